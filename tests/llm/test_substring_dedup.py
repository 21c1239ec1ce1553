"""Repeated-passage removal against a plain dictionary of all windows."""

import random

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm.substring_dedup import drop_repeated_passages


def brute_force(texts, size):
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, own in enumerate(words):
        for k in range(len(own) - size + 1):
            first.setdefault(tuple(own[k:k + size]), i)
    out = {}
    for i, own in enumerate(words):
        gone = {j for k in range(len(own) - size + 1) if first[tuple(own[k:k + size])] < i
                for j in range(k, k + size)}
        out[i] = (len(own), len(gone), b" ".join(w for j, w in enumerate(own) if j not in gone).decode())
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    some = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") for _ in range(n)]
    passage, long = some(50), some(400)
    texts = [some(30) + passage + some(9), passage, some(80) + passage[:49] + some(3), passage + some(5) + passage,
             long, long[:120] + ["new"] + long[121:], long[100:260], some(20) + long[7:60], ["a"] * 130, ["a"] * 70]
    texts = [*map(" ".join, texts), *ODD_TEXTS, " \n".join(passage)]
    for size, gram in ((50, 10), (7, 3), (2, 2)):
        found = drop_repeated_passages(documents(spark, texts), size, gram).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute_force(texts, size)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(map(str, range(60)))
    rows = [(4, text, "en", None, None)] * 2 + [(2, text, None, None, None), (None, text + " end", None, None, None)]
    docs = clashing(spark.createDataFrame(rows, documents(spark, []).schema), "counter", "kept", "n_words")
    found = drop_repeated_passages(docs)
    assert found.columns == [c for c in docs.columns if c != "n_words"] + ["n_words", "n_removed"]
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect()) == [
        (0, 61, 0), (2, 60, 60), (4, 60, 60), (4, 60, 60)]
    assert drop_repeated_passages(documents(spark, [])).count() == 0
