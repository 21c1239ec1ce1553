"""Removal of passages that an earlier document already has, down to windows of 50 words.

A word goes if a window of ``window`` consecutive words covers it whose words also stand in
a document with a smaller id.  Windows are judged on the input, not on what is left.

Counting all windows exactly would shuffle a row for every word.  So a count-min sketch
comes first.  A window's counter is chosen by the smallest hash among its runs of ``gram``
words: equal windows share a counter, and neighbouring windows mostly do, so a document
raises few counters.  Each partition counts its own and the shuffle adds them up; the
counters are rows, so the sketch grows with the corpus and no task holds it whole.  It can
only overestimate: a window in two documents has a count of two at least.  The second pass
groups just the windows estimated as repeated, by 96 bits of their hash, and finds the
smallest document of each.

Defined results: words are separated by ASCII white space, and kept words are joined by one
space; texts of fewer words than a window keep all; a null text has no words and becomes
empty; rows that share an id are one document; a null id is smaller than all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType)

from volspark.llm.frames import packed, saved, split_words, text_slices, unpacked
from volspark.llm.windows import mixed, window_hashes

COUNTER_BITS = 48


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, vocabulary, offsets = split_words(texts)
    own = np.array([xxhash.xxh64_intdigest(x) for x in vocabulary.to_pylist()], np.uint64)
    return own[codes], offsets


def _counters(words: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Counter of the window from each word on: the smallest hash of a run of ``gram`` words in it."""
    least, span, runs = window_hashes(words, gram), 1, window - gram + 1
    while span < runs:
        step = min(span, runs - span)
        least = np.minimum(least[:max(len(least) - step, 0)], least[step:])
        span += step
    return (least >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def _document_counters(window: int, gram: int):
    @F.arrow_udf(ArrayType(LongType()))
    def counters(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            words, offsets = _word_hashes(part)
            for start, end in zip(offsets, offsets[1:]):
                out.append(np.unique(_counters(words[start:end], window, gram))
                           if end - start >= window else np.zeros(0, np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return counters


_WINDOWS = pa.struct([("at", pa.int32()), ("key", pa.int64()), ("more", pa.int32())])


def _repeated_windows(window: int, gram: int):
    """The windows of each text whose counters are among the given ones, with their hashes."""

    @F.arrow_udf(ArrayType(StructType([
        StructField("at", IntegerType()), StructField("key", LongType()), StructField("more", IntegerType())])))
    def windows(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        at, keys, more, sizes, done = [], [], [], [], 0
        for part in text_slices(texts):
            words, offsets = _word_hashes(part)
            for i, (start, end) in enumerate(zip(offsets, offsets[1:]), done):
                own = words[start:end]
                hit = np.flatnonzero(np.isin(_counters(own, window, gram), repeated[i].values.to_numpy()))
                at.append(hit.astype(np.int32))
                keys.append(window_hashes(own, window)[hit].view(np.int64))
                more.append((window_hashes(mixed(own + np.uint64(1)), window)[hit] >> np.uint64(32))
                            .astype(np.uint32).view(np.int32))
                sizes.append(len(hit))
            done += len(part)
        rows = pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, kind), *x])) for x, kind in
             ((at, np.int32), (keys, np.int64), (more, np.int32))], fields=list(_WINDOWS))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), rows)

    return windows


def _kept(window: int):
    @F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_words", LongType()),
                             StructField("n_removed", LongType())]))
    def kept(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, covered in zip(texts, starts):
            words = [x.decode() for x in (text.as_py() or "").encode().split()]  # of bytes: ASCII white space
            left = words
            if covered.is_valid:
                at = covered.values.to_numpy()
                change = np.bincount(at, minlength=len(words) + 1) - np.bincount(
                    at + window, minlength=len(words) + 1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append({"text": " ".join(left), "n_words": len(words), "n_removed": len(words) - len(left)})
        return pa.array(out, pa.struct(
            [("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return kept


def drop_repeated_passages(docs: DataFrame, window: int = 50, gram: int = 10,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages of earlier documents; adds ``n_words`` (before) and ``n_removed``."""
    rows = packed(docs, id_col, text_col).withColumn("version", F.crc32("text"))
    texts = rows.filter(F.col("text").isNotNull()).select("id", "version", "text")
    counters = texts.select("id", "version", F.explode(_document_counters(window, gram)("text")).alias("counter"))
    sketch = saved(counters.groupBy("counter").count().filter("count > 1").select("counter"), "window-counts")
    marked = counters.join(sketch, "counter").groupBy("id", "version").agg(
        F.collect_set("counter").alias("repeated"))

    def of_row(other: DataFrame) -> DataFrame:
        return other.withColumnsRenamed({"id": "of_id", "version": "of_version"})

    same_row = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    windows = saved(
        texts.join(of_row(marked), same_row)
        .select("id", "version", F.explode(_repeated_windows(window, gram)("text", "repeated")).alias("w"))
        .select("id", "version", "w.*"), "repeated-windows")
    order = F.struct(F.col("id").isNotNull().alias("named"), "id")
    first = saved(
        windows.groupBy("key", "more").agg(F.min(order).alias("first"), F.max(order).alias("last"))
        .filter("first < last").select("key", "more", "first"), "first-documents")
    covered = saved(
        windows.join(first, ["key", "more"]).filter(order > F.col("first"))
        .groupBy("id", "version").agg(F.collect_set("at").alias("starts")), "repeated-places")
    rows = rows.join(of_row(covered), same_row, "left").withColumn("kept", _kept(window)("text", "starts"))
    rows = rows.select("id", F.col("kept.text").alias("text"), "rest", "kept")
    return unpacked(rows, docs, id_col, text_col,
                    n_words=F.col("kept.n_words"), n_removed=F.col("kept.n_removed"))
