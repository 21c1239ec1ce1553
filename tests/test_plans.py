"""Physical plan properties: shuffle count, no single-partition windows, pushdown, layout independence."""

import re

import pytest

from tests.compare import assert_frames_match
from volspark import tables
from volspark.operators import cleaning, indicators
from volspark.plans import dashboard, features, store
from volspark.session import run_folder
from volspark.sources import feature_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_build_shuffles_twice_and_never_to_one_partition(spark, sf01):
    plan = _plan(features.asset_features(spark, sf01))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in plan
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [features.asset_features, features.true_range_atr, features.liquidity_features])
def test_gap_fill_and_indicators_share_a_sort(spark, sf01, query):
    """Every sort holds all rows of a task: one serves the fill from later rows, one all that looks back."""
    assert _plan(query(spark, sf01)).count("Sort [") == 2


def test_each_number_is_parsed_once(spark, sf01):
    plan = _plan(features.coerce_bar_values(spark, sf01))
    assert [len(re.findall(rf"cast\({name}#\d+ as double", plan)) for name in cleaning.VALUE_COLUMNS] == [1] * 6


def test_store_filters_reach_the_scan(spark, sf01):
    path = run_folder(spark, "plan-test-store")
    feature_store.write_feature_store(features.labeled_features(spark, sf01), path)
    stored = feature_store.read_feature_store(spark, path)
    plan = _plan(stored.filter("year = 2020 AND crypto_name = 'Quorvex'").select("date", "close"))
    assert "PartitionFilters: [isnotnull(year" in plan and "PushedFilters: [IsNotNull(crypto_name)" in plan
    assert "ReadSchema: struct<crypto_name:string,date:date,close:double>" in plan
    assert stored.columns == indicators.STORE_COLUMNS
    assert dict(stored.dtypes)["year"] == "bigint"


def test_features_do_not_depend_on_input_layout(spark, odd):
    raw = tables.raw_bars(spark, odd)
    a = indicators.asset_features(cleaning.clean_bars(raw)).toPandas()
    shuffled = raw.repartition(13).sortWithinPartitions("crypto_name")
    b = indicators.asset_features(cleaning.clean_bars(shuffled)).toPandas()
    assert_frames_match(b, a, ["crypto_name", "date"], indicators.FEATURE_COLUMNS + [indicators.TARGET], rel=0, abs_tol=0)


def test_model_inputs_exclude_helpers_and_labels():
    schema = feature_store.store_schema()
    names = [n for n, _ in store.model_inputs(schema)]
    assert len(names) == 49 and "future_volatility_7d" not in names and "date" not in names


@pytest.mark.parametrize("query", [store.asset_list, dashboard.asset_history, dashboard.view_drilldowns,
                                   ])
def test_store_readers_compute_only_what_they_need(spark, odd, query):
    plan = _plan(query(spark, odd))
    assert "InPandas" not in plan and "market_cap#" not in plan.partition("price_bars")[0].rpartition("FileScan")[2]


def test_asset_filter_reaches_the_raw_scan(spark, odd):
    plan = _plan(dashboard.asset_history(spark, odd))
    above_scan = plan.partition("price_bars.parquet")[0].splitlines()[-2]
    assert "Filter" in above_scan and "= Quorvex" in above_scan
