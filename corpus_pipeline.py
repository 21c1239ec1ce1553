"""Clean a corpus of documents for training and encode it.

Each stage takes the documents that the one before kept and returns their columns; the last
adds the encoded pieces.  Between stages the documents are written to the shared folder and
read again.  Rows with null or empty texts have no language and go in the first stage; empty
tables stay empty; columns that the stages do not know come through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volspark.llm.decontamination import find_questions
from volspark.llm.frames import packed, saved, unpacked
from volspark.llm.jobs import piece_model
from volspark.llm.language import identify_languages, learn_languages
from volspark.llm.line_dedup import drop_shared_lines
from volspark.llm.piece_encoding import encode
from volspark.llm.simhash import keep_one_per_group


def _rows(docs: DataFrame) -> DataFrame:
    """Id, text and a struct of all else, so that no column can clash with an operator's results."""
    return packed(docs, "doc_id", "text")


def _columns(rows: DataFrame, docs: DataFrame, **added: Column) -> DataFrame:
    return unpacked(rows, docs, "doc_id", "text", **added)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table is labelled with."""
    model = learn_languages(docs)
    found = identify_languages(_rows(docs), model, id_col="id")
    return _columns(found.filter(~F.col("language_rejected")), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that several share; ``n_chars`` follows the text."""
    kept = _columns(drop_shared_lines(_rows(docs), id_col="id"), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _columns(keep_one_per_group(_rows(docs), id_col="id"), docs)


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that have no question of the benchmark."""
    found = find_questions(_rows(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="id")
    return _columns(found.filter(F.size("leaked_items") == 0), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a sampled segmentation into pieces, which decodes to the very text."""
    return _columns(encode(_rows(docs), piece_model(), id_col="id"), docs, pieces=F.col("pieces"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_questions),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
