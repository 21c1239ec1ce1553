"""Raw-file profile tables against a row-by-row pandas re-statement of their definitions."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from volspark.plans import profiling


def _typed(folder):
    raw = pd.read_parquet(os.path.join(folder, "price_bars.parquet"))
    t = pd.DataFrame({
        "ingest_order": raw["row_id"],
        "crypto_name": [("nan" if s is None else s) for s in raw["crypto_name"]],
        "date": [brute_force.date(s) for s in raw["date"]],
        "close": [brute_force.num(s, keep_inf=True) for s in raw["close"]],
    })
    t["_undated"] = t["date"].isna()
    t["_d"] = [d.toordinal() if d else 0 for d in t["date"]]
    return t.sort_values(["crypto_name", "_undated", "_d", "ingest_order"], kind="mergesort")


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _returns(t):
    out = []
    for _, g in t.groupby("crypto_name", sort=False):
        c = g["close"].to_numpy(float)
        for i in range(1, len(c)):
            if math.isnan(c[i]) or math.isnan(c[i - 1]):
                continue
            with np.errstate(all="ignore"):
                r = math.log(max(c[i], 1e-9)) - math.log(max(c[i - 1], 1e-9)) if np.isfinite(c[i]) and np.isfinite(c[i - 1]) else np.log(np.maximum(c[i], 1e-9)) - np.log(np.maximum(c[i - 1], 1e-9))
            if np.isfinite(r):
                out.append(float(r))
    return np.array(out)


def test_mean_volatility_ranking(spark, folder):
    t = _typed(folder)
    means = {}
    for name, g in t.groupby("crypto_name", sort=False):
        c = g["close"].ffill().to_numpy(float)
        r = np.full(len(c), np.nan)
        with np.errstate(all="ignore"):
            for i in range(1, len(c)):
                if not math.isnan(c[i - 1]) and c[i - 1] != 0 and not math.isnan(c[i]):
                    r[i] = c[i] / c[i - 1] - 1
        vs = []
        for i in range(6, len(c)):
            w = r[i - 6: i + 1]
            if np.all(np.isfinite(w)):
                vs.append(float(np.std(w, ddof=1)))
        means[name] = float(np.mean(vs)) if vs else None
    ranked = sorted(means.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))[:5]
    got = profiling.mean_volatility_ranking(spark, folder).orderBy("rank").collect()
    assert [r["crypto_name"] for r in got] == [k for k, _ in ranked]
    for r, (_, v) in zip(got, ranked):
        assert (r["mean_vol"] is None and v is None) or math.isclose(r["mean_vol"], v, rel_tol=1e-9)


def test_return_histogram_and_density(spark, folder):
    x = _returns(_typed(folder))
    counts, edges = np.histogram(x, bins=100)
    got = profiling.return_histogram(spark, folder).orderBy("bin").toPandas()
    assert got["n"].tolist() == counts.tolist()
    assert np.allclose(got["bin_lo"].to_numpy(), edges[:-1], rtol=1e-12, atol=1e-15)
    dens = profiling.return_density(spark, folder).orderBy("point").toPandas()
    h = np.std(x, ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    w = (x.max() - x.min()) / 100
    want = np.array([(w / h) * np.sum(np.exp(-0.5 * ((g - x) / h) ** 2)) / math.sqrt(2 * math.pi) for g in grid])
    assert np.allclose(dens["x"].to_numpy(), grid, rtol=1e-12)
    assert np.allclose(dens["density"].to_numpy(), want, rtol=1e-9)


def test_correlation_matrix(spark, folder):
    raw = pd.read_parquet(os.path.join(folder, "price_bars.parquet"))
    cols = ["open", "high", "low", "close", "volume", "market_cap"]
    vals = pd.DataFrame({c: [brute_force.num(s) for s in raw[c]] for c in cols})
    want = vals.corr(method="pearson", min_periods=2)
    got = profiling.correlation_matrix(spark, folder).collect()
    assert len(got) == 36
    for r in got:
        w = want.loc[r["col_a"], r["col_b"]]
        if r["r"] is None:
            assert w != w
        else:
            assert math.isclose(r["r"], w, rel_tol=1e-9, abs_tol=1e-12)


def test_volume_cap_sample(spark, folder):
    a = profiling.volume_cap_sample(spark, folder).toPandas()
    b = profiling.volume_cap_sample(spark, folder).toPandas()
    n = len(pd.read_parquet(os.path.join(folder, "price_bars.parquet")))
    assert len(a) == min(5000, n) and a["ingest_order"].is_unique
    assert sorted(a["ingest_order"]) == sorted(b["ingest_order"])
