"""Language identification on made-up languages of random syllables."""

import random

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm.language import identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["stra", "ung", "ich", "ten"], "cc": ["ción", "es", "ña", "lo"]}


def text(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(lang, rng.randint(1, 60), rng), lang, None, None)
            for i, lang in enumerate(rng.choices(sorted(SYLLABLES), k=900))]
    rows += [(1000 + i, odd, None, None, None) for i, odd in enumerate([*ODD_TEXTS, "12 + 34 = ²"])]
    docs = clashing(spark.createDataFrame(rows, documents(spark, []).schema), "label", "found")
    model = learn_languages(docs.filter("doc_id % 3 != 0"), sample_docs=150)
    found = identify_languages(docs, model)
    assert found.columns == [*docs.columns, "language", "language_score", "language_rejected"]
    rows = found.collect()
    held = [r for r in rows if r.lang and r.doc_id % 3 == 0]
    assert sum(r.language == r.lang for r in held) / len(held) > 0.97
    assert sum(r.language_rejected for r in held) / len(held) < 0.02
    for r in rows:
        assert 0 <= r.language_score <= 1
        if not any(map(str.isalpha, r.text or "")):
            assert (r.language, r.language_rejected) == ("und", True)
        else:
            assert r.language in SYLLABLES


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None])
    found = identify_languages(docs, learn_languages(docs)).select("language", F.col("language_rejected"))
    assert [tuple(r) for r in found.collect()] == [("und", True)] * 2
    assert identify_languages(documents(spark, []), learn_languages(documents(spark, []))).count() == 0
