"""Comparison of a Spark result with expected pandas rows on a key, with float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or (isinstance(b, float) and math.isnan(b))
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], columns: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual.set_index(key).sort_index()
    e = expected.set_index(key).sort_index()
    assert list(a.index) == list(e.index), "keys differ"
    bad = []
    for c in columns:
        for k, x, y in zip(a.index, a[c].tolist(), e[c].tolist()):
            if not _close(x, y, rel, abs_tol):
                bad.append((c, k, x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
