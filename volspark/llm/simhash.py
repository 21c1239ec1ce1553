"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

A document's fingerprint has a bit set where more than half of its shingle hashes
have it.  Fingerprints link at ``max_distance`` differing bits or fewer, and
documents that links connect form one group.

Candidates come from the pigeonring principle.  The 64 bits form a ring of
``2 * max_distance + 1`` segments.  If two fingerprints differ in d bits or fewer,
some chain of consecutive segments keeps, at each of its lengths l, to the
proportional budget of ``l * d / segments`` differing bits.  The first segments of
such a chain have a budget below one, so they are equal: they are the join key, and
the longer chains' budgets prune the pairs before the full distance is checked.

Equal fingerprints are grouped first, so copies never form pairs.  A key that more
fingerprints share than masks exist is not joined with itself: there, fingerprints
meet if they are equal but for d masked bits, which finds the same links with work
in proportion to their number.

Defined results: A-Z count as a-z; texts with fewer words than a shingle hash as a
whole; texts that are null or without words have fingerprint 0 and link like others.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from volspark.llm.components import components
from volspark.llm.frames import packed, saved, unpacked

BITS = 64
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash over the XXH64 (seed 42) hashes of all word shingles; 0 without words."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space alone
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLE_BLOCK):
        bits = np.unpackbits(hashes[at:at + SHINGLE_BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(text, shingle_words)
                 for text in pc.fill_null(texts, "").cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints


def _low_bits(n: int) -> int:
    """Mask of the lowest ``n`` bits, as a signed long."""
    return (1 << n) - 1 if n < BITS else -1


def _turned(value: Column, by: int) -> Column:
    """The ring of bits turned so that bit ``by`` comes lowest."""
    if by == 0:
        return value
    return F.shiftrightunsigned(value, by).bitwiseOR(F.shiftleft(value, BITS - by))


def fingerprint_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct longs in column ``value`` at ``max_distance`` bits or fewer.

    Of fingerprints with a common key, all links are found for up to ``comb(...)``
    of them; above, enough links to connect all that a link connects.
    """
    n = 2 * max_distance + 1
    cuts = [BITS * i // n for i in range(2 * n + 1)]
    equal = next(k for k in range(n, 0, -1) if k * max_distance < n)  # segments with no budget

    def width(i: int, segments: int) -> int:
        return cuts[i + segments] - cuts[i]

    rows = values.select("value", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), turned.alias("turned"),
                 turned.bitwiseAND(F.lit(_low_bits(width(i, equal)))).alias("key"))
        for i in range(n) for turned in [_turned(F.col("value"), cuts[i])]))).alias("r")
    ).select("value", "r.*")
    free = min(width(i, equal) for i in range(n))
    most = comb(BITS - free, max_distance)
    sizes = saved(rows.groupBy("start", "key").agg(F.count("*").alias("size"))
                  .filter(F.col("size") > 1), "key-sizes")
    shared = rows.join(sizes, ["start", "key"])

    a, b = (shared.filter(F.col("size") <= most).select(
        "start", "key", F.col("value").alias(name), F.col("turned").alias(f"turned_{name}"))
        for name in "ab")
    differing = F.col("turned_a").bitwiseXOR(F.col("turned_b"))
    chain = reduce(Column.__or__, (
        (F.col("start") == i) & reduce(Column.__and__, (
            F.bit_count(differing.bitwiseAND(F.lit(_low_bits(width(i, k)))))
            <= k * max_distance // n for k in range(equal + 1, n + 1)))
        for i in range(n)))
    pairs = a.join(b, ["start", "key"]).filter((F.col("a") < F.col("b")) & chain).select("a", "b")

    masked = shared.filter(F.col("size") > most).withColumn("bit", F.lit(free - 1))
    marks = []
    for k in range(max_distance):
        masked = masked.withColumn("bit", F.explode(F.sequence(
            F.col("bit") + 1, F.lit(BITS - max_distance + k)))).withColumn(f"bit_{k}", F.col("bit"))
        masked = masked.withColumn("turned", F.col("turned").bitwiseAND(
            F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")))))
        marks.append(f"bit_{k}")
    alike = Window.partitionBy("start", "turned", *marks)  # 2 ** max_distance rows at most
    stars = masked.select(F.min("value").over(alike).alias("a"), F.col("value").alias("b"))
    return pairs.union(stars.filter(F.col("a") < F.col("b"))).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``version`` (hash of the text), ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id of the document's group, null only if all its ids are.
    """
    prints = saved(
        packed(docs, id_col, text_col).select(
            F.col("id").alias(id_col), F.xxhash64("text").alias("version"),
            _fingerprints(shingle_words)("text").alias("fingerprint")),
        "fingerprints")
    values = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct")
    links = fingerprint_links(values.select(F.col("fingerprint").alias("value")), max_distance)
    groups = values.join(components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(groups.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select(id_col, "version", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with its smallest id.

    Rows without an id go only where another row of their group has one; of groups
    without any id, one row stays.
    """
    found = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    kept = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "version")).alias("kept")
    ).select(F.col("kept.id").alias("kept_id"), F.col("kept.version").alias("kept_version"))
    rows = packed(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id"))
                     & (F.col("version") == F.col("kept_version")), "left_semi")
    return unpacked(rows.dropDuplicates(["id", "version"]), docs, id_col, text_col)
