"""Fingerprints and recovered differences against plain sets of passages."""

import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS
from volspark.llm.fingerprints import _PASSAGE, changed_passages, fingerprint, likeness


def passages(text):
    return {xxhash.xxh64_intdigest(x.rstrip()) for x in _PASSAGE.findall((text or "").encode())}


def test_matches_plain_sets(spark):
    rng = random.Random(2)
    text = lambda n: ". ".join("".join(rng.choices("abcdef", k=6)) for _ in range(n))
    long = text(3000)
    texts = [(long, long), (long, long[:8000] + text(900)), (text(3), text(2000)), (text(8), text(8))]
    texts += [(a, b) for a in ODD_TEXTS for b in (a, None, "a word", long)]
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(texts)], "i int, old string, new string")
    found = rows.select("*", fingerprint("old").alias("a"), fingerprint("new").alias("b"),
                        likeness("old", "new").alias("like"), changed_passages("old", "new").alias("changes"))
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        old, new = passages(r.old), passages(r.new)
        assert r.like == (len(old & new) / len(old | new) if old | new else 1)
        assert {x % 2**64 for x in r.changes.removed} == old - new
        assert {x % 2**64 for x in r.changes.added} == new - old
        assert (r.a == r.b) == (old == new)
    assert found.limit(0).count() == 0


def test_stored_fingerprints_tell_small_changes_without_the_texts(spark):
    words = [f"part {i} of the text." for i in range(500)]
    rows = [(" ".join(words), " ".join(words[:-2] + ["another end."])), ("same", "same"), (None, "")]
    texts = spark.createDataFrame(rows, "old string, new string")
    stored = texts.select(fingerprint("old").alias("a"), fingerprint("new").alias("b"))
    found = stored.select(likeness(F.lit(""), F.lit(""), ("a", "b")).alias("like")).collect()
    assert sorted(r.like for r in found) == [498 / 501, 1, 1]
