"""Shared plumbing of the text operators.

Operators take a table of documents and return its rows with columns added.  An
input column that has the name of a result column is replaced by the result;
all other columns come through untouched.  While an operator works, they travel
in one struct, so that no name of theirs can clash with a working column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volspark.session import run_folder

SLICE_BYTES = 8 << 20
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id``, ``text``, and ``rest``: a struct of every other column."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.struct(*rest or [F.lit(None).cast("boolean").alias("none")]).alias("rest"),
    )


def unpacked(df: DataFrame, docs: DataFrame, id_col: str, text_col: str,
             **added: Column) -> DataFrame:
    """The columns of ``docs`` in their order, then the added ones."""
    own = {id_col: F.col("id"), text_col: F.col("text")}
    kept = [own.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns if c not in added]
    return df.select(*kept, *(column.alias(name) for name, column in added.items()))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later jobs start from the written rows, also after executors are lost, and
    Spark plans their joins with known sizes and splits skewed ones.  The shuffle files of
    the finished job are removed at once, so that the disk holds one job's at a time.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, purpose)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.select("*").write.parquet(path)  # select: a plan made under the setting
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes`` (one text at least), nulls as empty texts."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between runs of ASCII white space.

    Returns each word's number in the vocabulary, the vocabulary, and the offsets
    at which each text's words begin (with the end of the last).
    """
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = words.filter(full).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, before[offsets]
