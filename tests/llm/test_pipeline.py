"""The stages one after another on small tables, with odd rows. All texts are made up."""

import os

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, clashing, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
QUESTION = "Which of the old rivers in the north flows past three castles before it reaches the sea?"


def test_stages_keep_clean_documents(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    footer = "Read our terms of use before you go on"
    own = [f"Document {'abcdefghij'[i]} tells of {w} and nothing else.\n{footer}" for i, w in enumerate(
        ["ships at sea", "green hills", "a long winter", "bread", "stone walls", "two brothers"])]
    texts = [*own, own[1], f"Before this. {QUESTION} After it.\n{footer}", None, "", "12 34"]
    docs = clashing(documents(spark, texts).fillna("en", "lang"), "pieces", "n_dropped", "language", "fingerprint")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {0, 1, 2, 3, 4, 5}
    assert [footer in found[i].text for i in range(6)] == [False] * 6
    assert all(r.n_chars == len(r.text) and r.pieces and r.fingerprint == "own fingerprint" for r in found.values())


@pytest.mark.parametrize("texts", [[], ODD_TEXTS])
def test_each_stage_returns_the_columns(spark, tmp_path, texts):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = clashing(documents(spark, texts), "leaked_items", "lossless")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.schema.simpleString() == docs.schema.simpleString()
        assert found.count() <= len(texts)
    last = corpus_pipeline.encode_texts(spark, docs, str(tmp_path))
    assert last.columns == [*docs.columns, "pieces"] and last.count() == len(texts)
