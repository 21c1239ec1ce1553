"""Dashboard tables over stored forecasts: snapshot, bands, focus sets, watchlist, alerts, drill-down.

The snapshot holds one row per asset, so every table here is bounded by the
number of assets; top-k tables use TakeOrderedAndProject (a per-partition top-k
merged once), and only fixed-size results (a handful of rows) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volspark.functions.formatting import compact_currency, fixed_decimals, risk_icon, risk_label
from volspark.functions.parsing import finite_or_null
from volspark.operators.splits import exact_quantile

DEFAULT_THRESHOLD = 0.05
DEFAULT_HORIZON = 180
HORIZON_MIN, HORIZON_MAX = 60, 365
DEFAULT_ASSET = "Quorvex"
LARGE_CAPS = "Large caps"
SMALLER_CAPS = "Smaller caps"
ALL_ASSETS = "All assets"
LARGE_CAPS_COUNT = 12
WATCHLIST_SIZE = 10
RECENT_ROWS = 20


def latest_forecast_per_asset(forecasts: DataFrame) -> DataFrame:
    """Per asset, the forecast with the latest as_of_date, then scored_at, then forecast_id.

    One aggregate of max(struct) with partial aggregation: an asset scored in
    every run is reduced on the map side before the shuffle.
    """
    best = forecasts.groupBy("crypto_name").agg(F.max(F.struct(
        "as_of_date", "scored_at", "forecast_id", "predicted_volatility", "market_cap")).alias("b"))
    pv = F.col("b.predicted_volatility")
    return best.select(
        "crypto_name",
        F.col("b.as_of_date").alias("as_of_date"),
        F.col("b.forecast_id").alias("forecast_id"),
        F.when(~F.isnan(pv), pv).alias("predicted_volatility"),
        finite_or_null(F.col("b.market_cap")).alias("market_cap"),
    )


def risk_bands(snapshot: DataFrame) -> DataFrame:
    pv = F.col("predicted_volatility")
    return snapshot.select("crypto_name", "predicted_volatility",
                           risk_label(pv).alias("risk_label"), risk_icon(pv).alias("risk_icon"))


def compact_market_cap(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("crypto_name", "market_cap", compact_currency(F.col("market_cap")).alias("market_cap_text"))


def market_snapshot(snapshot: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One-row overview; the share counts NULL predictions as below the threshold.

    The median is exact (mean of the two middle values for an even count) and is
    found from global positions of the sorted predictions, not by buffering every
    value in one aggregate.
    """
    pv = F.col("predicted_volatility")
    median = exact_quantile(snapshot, "predicted_volatility", 0.5)
    agg = snapshot.agg(
        F.count_distinct("crypto_name").alias("assets"),
        F.avg(pv).alias("mean_prediction"),
        F.max(pv).alias("max_prediction"),
        F.lit(median).cast("double").alias("median_prediction"),
        F.try_divide(F.count_if(pv >= F.lit(threshold)).cast("double"), F.count(F.lit(1))).alias("share_at_or_above"),
    )
    return agg.select("assets", "mean_prediction", "max_prediction", "median_prediction",
                      risk_label(F.col("median_prediction")).alias("typical_risk"), "share_at_or_above")


def large_caps_focus(snapshot: DataFrame) -> DataFrame:
    return (snapshot.orderBy(F.col("market_cap").desc_nulls_last(), F.col("crypto_name").asc())
            .limit(LARGE_CAPS_COUNT).select("crypto_name", "market_cap", "predicted_volatility"))


def smaller_caps_focus(snapshot: DataFrame) -> DataFrame:
    """Rows with a cap at or below the median cap (NULL caps dropped).

    The median is one scalar, computed first and applied as a literal filter.
    """
    median = exact_quantile(snapshot, "market_cap", 0.5)
    cols = snapshot.select("crypto_name", "market_cap", "predicted_volatility")
    if median is None:
        return cols.limit(0)
    return cols.filter(F.col("market_cap") <= F.lit(float(median)))


def focus_set(snapshot: DataFrame, focus_mode: str | None) -> DataFrame:
    """Exactly 'Large caps' or 'Smaller caps' narrow the set; any other text keeps every row."""
    if focus_mode == LARGE_CAPS:
        return large_caps_focus(snapshot)
    if focus_mode == SMALLER_CAPS:
        return smaller_caps_focus(snapshot)
    return snapshot.select("crypto_name", "market_cap", "predicted_volatility")


def alert_breaches(snapshot: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   focus_mode: str = ALL_ASSETS) -> DataFrame:
    return (focus_set(snapshot, focus_mode)
            .filter(F.col("predicted_volatility") >= F.lit(threshold))
            .select("crypto_name", "predicted_volatility"))


def _watch_order() -> list[Column]:
    return [F.col("predicted_volatility").desc_nulls_last(), F.col("crypto_name").asc()]


def watchlist(snapshot: DataFrame, focus_mode: str = ALL_ASSETS) -> DataFrame:
    """Top ten of the focus set by prediction, with band, 3-decimal prediction and compact cap."""
    top = focus_set(snapshot, focus_mode).orderBy(*_watch_order()).limit(WATCHLIST_SIZE)
    pv = F.col("predicted_volatility")
    return top.select(
        F.row_number().over(Window.orderBy(*_watch_order())).cast("bigint").alias("rank"),
        "crypto_name",
        F.concat(risk_icon(pv), F.lit(" "), risk_label(pv)).alias("risk_level"),
        fixed_decimals(pv, 3).alias("predicted_text"),
        compact_currency(F.col("market_cap")).alias("market_cap_text"),
    )


def clamp_horizon(h: Column) -> Column:
    return F.least(F.greatest(F.coalesce(h, F.lit(DEFAULT_HORIZON)), F.lit(HORIZON_MIN)), F.lit(HORIZON_MAX))


def forecast_for_date(forecasts: DataFrame) -> DataFrame:
    """Per (asset, as_of_date), the prediction of the latest scoring (scored_at, then forecast_id); NaN -> NULL."""
    best = forecasts.groupBy("crypto_name", "as_of_date").agg(
        F.max(F.struct("scored_at", "forecast_id", "predicted_volatility", "model_name")).alias("b"))
    pv = F.col("b.predicted_volatility")
    return best.select("crypto_name", F.col("as_of_date").alias("date"),
                       F.when(~F.isnan(pv), pv).alias("predicted_volatility"),
                       F.col("b.model_name").alias("model_name"))


def alert_episodes(forecasts: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Unbroken runs of an asset's forecasts at or above ``threshold``, and how many the market confirmed.

    A lower or missing prediction ends a run, a week without a forecast does not.  The
    forecasts below the threshold so far number the runs.  ``labels`` has the realized
    ``future_volatility_7d`` per (crypto_name, date), and only forecasts in a run look it up.
    """
    in_time = Window.partitionBy("crypto_name").orderBy("date")
    high = F.coalesce(F.col("predicted_volatility") >= F.lit(threshold), F.lit(False))
    runs = forecast_for_date(forecasts).select(
        "crypto_name", "date", "predicted_volatility", high.alias("high"),
        F.count_if(~high).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
        F.lead("date").over(in_time).isNull().alias("latest")).filter("high")
    labels = labels.select("crypto_name", "date", "future_volatility_7d", F.lit(True).alias("known"))
    return runs.join(labels, ["crypto_name", "date"], "left").groupBy("crypto_name", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("forecasts"),
        F.max("predicted_volatility").alias("peak_prediction"), F.bool_or("latest").alias("ongoing"),
        F.count("known").alias("realized"),
        F.count_if(F.col("future_volatility_7d") >= F.lit(threshold)).alias("confirmed")).drop("run")


def asset_history(store: DataFrame, forecasts: DataFrame, asset: str = DEFAULT_ASSET,
                  horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """One asset's latest ``horizon`` store rows (clamped to 60..365) with stored forecast and label."""
    h = max(HORIZON_MIN, min(HORIZON_MAX, int(horizon)))
    rows = (store.filter(F.col("crypto_name") == F.lit(asset))
            .select("crypto_name", "date", "close", "future_volatility_7d")
            .orderBy(F.col("date").desc()).limit(h))
    preds = forecast_for_date(forecasts.filter(F.col("crypto_name") == F.lit(asset))).drop("model_name")
    return rows.join(preds, ["crypto_name", "date"], "left").select(
        "crypto_name", "date", "close", "predicted_volatility", "future_volatility_7d")


def predicted_vs_realized(history: DataFrame) -> DataFrame:
    """Long form: one row per date and series; NULL values stay as rows."""
    return history.select("date", F.explode(F.array(
        F.struct(F.lit("predicted_volatility").alias("series"), F.col("predicted_volatility").alias("volatility")),
        F.struct(F.lit("future_volatility_7d").alias("series"), F.col("future_volatility_7d").alias("volatility")),
    )).alias("s")).select("date", "s.series", "s.volatility")


def recent_rows(history: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    return (history.orderBy(F.col("date").desc()).limit(n)
            .select("date", "close", "predicted_volatility", "future_volatility_7d"))
