"""Clean panel and every indicator, against the row-by-row re-statement on the test tables."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.compare import assert_frames_match
from volspark.operators import indicators, smoothing
from volspark.operators.indicators import FEATURE_COLUMNS, TARGET
from volspark.plans import features


def _raw_pandas(folder):
    return pd.read_parquet(os.path.join(folder, "price_bars.parquet"))


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    panel = brute_force.clean(_raw_pandas(folder))
    return panel, brute_force.features(panel)


def test_clean_bars(spark, folder, expected):
    panel, _ = expected
    got = features.clean_bars(spark, folder).toPandas()
    assert_frames_match(got, panel, ["crypto_name", "date"], brute_force.VALUES)


def test_asset_features(spark, folder, expected):
    _, feats = expected
    got = features.asset_features(spark, folder).toPandas()
    assert_frames_match(got, feats, ["crypto_name", "date"], [*FEATURE_COLUMNS, TARGET], rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_assets_are_smoothed_whole_in_batches_of_any_size(batch_rows):
    sizes = [1, 40, 3, 200, 90]
    close = np.random.default_rng(4).uniform(1, 9, sum(sizes))
    rows = pa.table({"close": close, "_day": np.concatenate([np.arange(1, n + 1) for n in sizes])})
    batches = list(smoothing._smooth_assets(iter(rows.to_batches(max_chunksize=batch_rows))))
    found = pa.Table.from_batches(batches).to_pandas()
    assert np.array_equal(found.close, close) and len(batches) <= max(len(sizes), len(rows) // batch_rows + 1)
    for end, n in zip(np.cumsum(sizes), sizes):
        own = found[end - n:end]
        assert own.ema_12.to_numpy() == pytest.approx(own.close.ewm(span=12, adjust=False).mean().to_numpy())
        assert own.rsi_14.notna().sum() == max(0, n - 14)


def test_the_pass_over_all_indicators_equals_the_window_expressions(spark):
    """Assets of 1 to 60 rows, some without any volume or close."""
    rng, rows = np.random.default_rng(4), []
    for size in (1, 2, 7, 8, 9, 31, 60):
        for kind in range(3):
            for day in range(size):
                close, volume = (float(v) for v in np.exp(rng.normal(size=2)))
                rows.append((f"{kind}-{size}", dt.date(2021, 1, 1) + dt.timedelta(days=day), None, close, close + 1, close / 2,
                             None if kind == 1 else close, None if kind == 2 else volume, 5.0))
    panel = spark.createDataFrame(rows, "crypto_name string, date date, timestamp timestamp, open double, high double, low double, "
                                        "close double, volume double, market_cap double")
    order = ["crypto_name", "date"]
    found = indicators.asset_features(panel).toPandas().sort_values(order, ignore_index=True)
    plain = indicators.window_features(panel).toPandas().sort_values(order, ignore_index=True)
    shared = [c for c in found.columns if c in plain.columns]
    assert len(found.columns) - len(shared) == 4  # the recursive ones
    pd.testing.assert_frame_equal(found[shared], plain[shared], rtol=1e-12)
