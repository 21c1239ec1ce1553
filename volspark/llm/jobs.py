"""Jobs over a folder of tables: each reads its whole table and returns one operator's result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volspark.llm.decontamination import find_questions
from volspark.llm.language import identify_languages, learn_languages
from volspark.llm.licenses import find_licenses
from volspark.llm.line_dedup import drop_shared_lines
from volspark.llm.personal_data import CERTAIN, find_personal_data
from volspark.llm.piece_encoding import encode
from volspark.llm.quality_rules import judge_quality, learn_quality
from volspark.llm.simhash import near_duplicates
from volspark.llm.substring_dedup import drop_repeated_passages


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", *columns)


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many went because other documents share them, the rest's digest."""
    return drop_shared_lines(_documents(spark, folder, "text")).select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and the smallest document that near-duplicate links reach."""
    return near_duplicates(_documents(spark, folder, "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file, by default the one in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def sampled_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a sampled segmentation into pieces, and whether it decodes to the very text."""
    encoded = encode(_documents(spark, folder, "text"), piece_model())
    return encoded.select("doc_id", F.array_size("pieces").alias("n_pieces"), "pieces", "lossless")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language, by a model that a fifth of the documents is kept from."""
    docs = _documents(spark, folder, "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), F.col("language_rejected").alias("rejected"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licence that its whole text is, and the licence notices in it by line."""
    return find_licenses(_documents(spark, folder, "text")).select("doc_id", "license", "notices")


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the benchmark's questions that it has, also with other numbers, names or units."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_questions(_documents(spark, folder, "text"), benchmark).select(
        "doc_id", "leaked_items", (F.size("leaked_items") > 0).alias("contaminated"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many went as part of earlier documents' passages, the rest's digest."""
    return drop_repeated_passages(_documents(spark, folder, "text")).select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans of each certain kind it has, their digest, and all spans as text."""
    found = find_personal_data(_documents(spark, folder, "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, CERTAIN), F.sha2(listed(F.filter("spans", lambda s: s.certain)), 256)
                        .alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, symbols and repetitions, whether a fixed rule drops it, and the verdict of the trees."""
    docs = _documents(spark, folder, "text")
    trees = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, trees).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "quality_chance")
