"""Quality rules: counts against a word-by-word re-statement, trees against their own constraints and labels."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm import quality_rules as rules

TEXTS = ["a b c d e a b c d e f", "one\ntwo\n one\none\n \n \ntwo", "É* #tag <b>50%</b>\x0b|x|", "x " * 9, "ABC def. 12!", *ODD_TEXTS]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_brute_force():
    found = rules.count(pa.array([t or "" for t in TEXTS]))
    assert [tuple(int(found[c][i]) for c in rules.COUNTS[:5]) for i in range(len(TEXTS))] == [brute_force(t) for t in TEXTS]


def test_chances_never_rise_with_a_falling_input():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    good = (x[:, 0] + np.sin(9 * x[:, 1]) + rng.normal(0, 0.3, 3000) < 0.9).astype(float)
    trees = rules.fit(x, good, [-1, 0, 0])
    ((low, high),) = [np.sort(rng.random((2, 500)), axis=0)]
    rest = rng.random((500, 2))
    assert (trees.chances(np.column_stack([low, rest])) >= trees.chances(np.column_stack([high, rest])) - 1e-12).all()
    assert ((trees.chances(x) > 0.5) == good).mean() > 0.85


def test_flat_nodes_equal_a_walk():
    rng = np.random.default_rng(2)
    x = rng.random((500, 2))
    trees = rules.fit(x, (x.sum(axis=1) > 1).astype(float), [0, 0], rounds=7)

    def walk(row):
        score = trees.start
        for at in trees.roots:
            for _ in range(trees.depth):
                j, threshold, left, right, _ = trees.nodes[at]
                at = int(left if row[int(j)] < threshold else right)
            score += trees.nodes[at][4]
        return 1 / (1 + np.exp(-score))

    assert trees.chances(x) == pytest.approx([walk(row) for row in x])


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trees = rules.learn_quality(docs, labels.filter(~held_out))
    judged = rules.judge_quality(docs.join(labels.filter(held_out).dropna(), "doc_id"), trees).select("quality", "kept", "base_failed").toPandas()
    judged = judged[~judged.base_failed]
    good = judged.quality == 1
    assert judged.kept[good].mean() > 0.98 and judged.kept[~good].mean() < 0.1


def test_odd_rows_and_one_kind_of_labels(spark):
    docs = clashing(documents(spark, TEXTS + ["good words " + " ".join(map(str, range(20)))] * 2), "counts", "chance", "kept")
    docs = docs.union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    trees = rules.learn_quality(docs, spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int"))
    found = rules.judge_quality(docs, trees).collect()
    assert len(found) == len(TEXTS) + 3 and {r.doc_id for r in found if r.kept} == {len(TEXTS), len(TEXTS) + 1}
    assert rules.judge_quality(docs.limit(0), trees).count() == 0
