"""Removal of lines that many documents share, such as menus, footers and notices.

Each line's key is the line without ASCII white space at its ends and with A-Z in
lower case.  Keys are hashed to 128 bits, and the distinct documents of each hash
counted.  Lines in ``min_docs`` documents or more stay only in the document with
the largest id; the others lose them.  The rest is put together by position.

Defined results: a null text counts as one empty line and stays null; lines with
keys shorter than ``min_chars`` code points always stay; rows that share an id are
one document for the count, and each keeps its own text; a null id is one more
document, smaller than all others.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from volspark.llm.frames import packed, saved, unpacked

WHITE_SPACE = b" \t\n\v\f\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None if the key is too short to count."""
    key = line.strip(WHITE_SPACE).lower()  # of bytes: changes A-Z alone
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(min_chars: int):
    @F.arrow_udf(ArrayType(BinaryType()))
    def keys(texts: pa.Array) -> pa.Array:
        found = [[line_key(line, min_chars) for line in text.split(b"\n")]
                 for text in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
        return pa.array(found, pa.list_(pa.binary()))

    return keys


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, lines in zip(texts.to_pylist(), dropped.to_pylist()):
        if text is not None:
            gone = set(lines)
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines they share; adds ``n_lines`` (before) and ``n_dropped``."""
    rows = packed(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    lines = (
        rows.select("id", "version", F.posexplode(_line_keys(min_chars)("text")).alias("line", "key"))
        .filter(F.col("key").isNotNull())
    )
    shared = saved(
        lines.groupBy("key")
        .agg((F.countDistinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("n_docs"),
             F.max("id").alias("last_id"))
        .filter(F.col("n_docs") >= min_docs)
        .select("key", "last_id"),
        "shared-lines")
    dropped = (
        lines.join(shared, "key")
        .filter(~F.col("id").eqNullSafe(F.col("last_id")))
        .groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    kept = rows.join(
        dropped,
        F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version")), "left")
    changed = F.when(F.col("dropped").isNotNull(), F.col("text"))
    kept = kept.select(
        "id", "rest",
        F.coalesce(_without_lines(changed, "dropped"), "text").alias("text"),
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return unpacked(kept, docs, id_col, text_col,
                    n_lines=F.col("n_lines"), n_dropped=F.col("n_dropped"))
