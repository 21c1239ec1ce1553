"""Models on small synthetic stores built here: trees, persistence, layout independence, importance, search."""

import datetime as dt
import time

import numpy as np
import pytest
from volspark.operators import splits
from volspark.plans import features

NUMERIC = ["signal", "noise_a", "noise_b"]
SETTINGS = {"learning_rate": 0.3, "max_depth": 3, "rounds": 15, "max_bins": 32, "min_samples_leaf": 5}


def _store(spark, n=600, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        s, a, b = (float(v) for v in rng.normal(size=3))
        y = float(0.05 + 0.04 * s * s + 0.001 * rng.normal())
        rows.append((f"A{i % 5}", dt.date(2020, 1, 1) + dt.timedelta(days=i // 5), s, a, b if i % 17 else None, y))
    return spark.createDataFrame(rows, "crypto_name string, date date, signal double, noise_a double, "
                                       "noise_b double, future_volatility_7d double")


def _plain_tree(x, assets, slope, curve, s):
    """Value of each row after one tree that tries every split of every node, the best node first."""
    leaves, done = [(np.arange(len(x)), 0)], []

    def best(rows):
        def gain(side):
            return slope[side].sum() ** 2 / (curve[side].sum() + s["l2_regularization"])

        masks = [x[rows, j] < (a + b) / 2 for j in range(x.shape[1]) for v in [np.unique(x[:, j])] for a, b in zip(v, v[1:])]
        masks += [assets[rows] == name for name in np.unique(assets)]
        fits = [m for m in masks if min(m.sum(), (~m).sum()) >= s["min_samples_leaf"]]
        return max(((gain(rows[m]) + gain(rows[~m]) - gain(rows), i) for i, m in enumerate(fits)), default=(0, 0)), fits

    while leaves and len(leaves) + len(done) < s["max_leaf_nodes"]:
        found = [(best(rows), rows, depth) for rows, depth in leaves]
        ((top, i), fits), rows, depth = max(found, key=lambda f: f[0][0][0] if f[2] < s["max_depth"] else 0)
        if top <= 1e-10 or depth >= s["max_depth"]:
            break
        leaves = [leaf for leaf in leaves if leaf[0] is not rows] + [(rows[fits[i]], depth + 1), (rows[~fits[i]], depth + 1)]
    out = np.empty(len(x))
    for rows, _ in leaves:
        out[rows] = -s["learning_rate"] * slope[rows].sum() / (curve[rows].sum() + s["l2_regularization"])
    return out


def test_training_rows_are_the_earliest(spark):
    store = _store(spark, n=23)
    split = splits.chronological_split(store, 0.3).filter("split = 'train'").select("date", "crypto_name")
    early = store.filter(splits.in_training(store, 0.3)).select("date", "crypto_name")
    assert early.count() == 16 and early.exceptAll(split).isEmpty()
    assert store.limit(0).filter(splits.in_training(store.limit(0))).isEmpty()


def _walked(trees, numbers, assets):
    """Sum of all trees for each row, from root to leaf one row and tree at a time."""
    total = np.zeros(len(numbers))
    for i, at in ((i, root) for i in range(len(numbers)) for root in trees.roots):
        while trees.left[at] != at:
            own = trees.asset[at]
            left = numbers[i, trees.column[at]] < trees.threshold[at] if own < 0 else trees.names[own] == assets[i]
            at = trees.left[at] if left else trees.right[at]
        total[i] += trees.value[at]
    return total
