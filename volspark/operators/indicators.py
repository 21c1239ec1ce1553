"""Per-asset technical indicators, calendar fields and the forward-volatility label.

Every indicator is a window expression over ``Window.partitionBy(asset).orderBy(date)``
with ROWS frames, so "previous" means the asset's previous row, not the previous
calendar day.  Trailing n-row frames are partial at the start of an asset; means
skip NULLs; sample deviations need two values.  Any division by zero or any
infinite result is NULL.

All expressions sharing a partitioning and ordering run in the same window
operator, after a single shuffle by asset; Catalyst prunes the expressions a
query does not select.  No frame reaches to the end of the partition, so the
cost per row is bounded by the frame length.  ``FRAMES`` lists the means and
deviations over several rows; where all of them are wanted, the smoothing pass computes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volspark.functions.parsing import finite_or_null, safe_div
from volspark.operators.cleaning import in_time
from volspark.operators.smoothing import DEVIATION, FULL_DEVIATION, MEAN, add_ema_rsi

KEY = "crypto_name"
EPS = 1e-9
RANGE_EPS = 1e-6
ROLLING_WINDOWS = (3, 7, 14, 30)
FUTURE_WINDOW = 7
TARGET = "future_volatility_7d"
DAYS_TO_ORDINAL = 719163  # day number of 1970-01-01 when 0001-01-01 is day 1

PANEL_COLUMNS = ["crypto_name", "date", "timestamp", "open", "high", "low", "close", "volume", "market_cap"]

FEATURE_COLUMNS = [
    "log_return", "pct_change_close", "true_range", "atr_14",
    "close_ma_3", "close_ma_7", "close_ma_14", "close_ma_30",
    "close_std_3", "close_std_7", "close_std_14", "close_std_30",
    "volume_ma_3", "volume_ma_7", "volume_ma_14", "volume_ma_30",
    "return_std_3", "return_std_7", "return_std_14", "return_std_30", "volatility_ratio",
    "ema_12", "ema_26", "macd", "rsi_14", "bollinger_bandwidth_20",
    "momentum_3", "momentum_7", "volume_zscore_7",
    "liquidity_ratio", "volume_to_market_cap", "liquidity_trend_5",
    "price_range", "normalized_range", "body_size", "log_market_cap",
    "date_ordinal", "day_of_week", "week_of_year", "month", "year", "days_since_listing",
]
STORE_COLUMNS = [*PANEL_COLUMNS, *FEATURE_COLUMNS, TARGET]
INTEGER_FEATURES = ["date_ordinal", "day_of_week", "week_of_year", "month", "year", "days_since_listing"]


def _trailing(kind: str, column: str, rows: int) -> tuple[str, str, int, int]:
    return kind, column, 1 - rows, 0


# Name: kind, column, first and last row of the frame.  Names with '_' in front only serve other indicators.
FRAMES = {
    **{f"close_ma_{n}": _trailing(MEAN, "close", n) for n in ROLLING_WINDOWS},
    **{f"close_std_{n}": _trailing(DEVIATION, "close", n) for n in ROLLING_WINDOWS},
    **{f"volume_ma_{n}": _trailing(MEAN, "volume", n) for n in ROLLING_WINDOWS},
    **{f"return_std_{n}": _trailing(DEVIATION, "log_return", n) for n in ROLLING_WINDOWS},
    "_close_ma_20": _trailing(MEAN, "close", 20),
    "_close_std_20": _trailing(DEVIATION, "close", 20),
    "_volume_std_7": _trailing(DEVIATION, "volume", 7),
    "atr_14": _trailing(MEAN, "true_range", 14),
    "liquidity_trend_5": _trailing(MEAN, "volume_to_market_cap", 5),
    TARGET: (FULL_DEVIATION, "log_return", 1, FUTURE_WINDOW),
}


def _log_close(close: Column) -> Column:
    return F.when(close.isNotNull(), F.log(F.greatest(close, F.lit(EPS))))


def _rel_change(close: Column, k: int) -> Column:
    return finite_or_null(safe_div(close, F.lag(close, k).over(in_time())) - F.lit(1.0))


def _row_features(panel: DataFrame) -> DataFrame:
    """Indicators that read a row of the panel, or it and one earlier row."""
    w = in_time()
    close, high, low, volume = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    prev_close = F.lag(close).over(w)
    log_close = _log_close(close)
    hl = high - low
    hc = F.abs(high - prev_close)
    lc = F.abs(low - prev_close)
    exprs: list[Column] = [
        (log_close - F.lag(log_close).over(w)).alias("log_return"),
        _rel_change(close, 1).alias("pct_change_close"),
        F.when(hl.isNotNull() & hc.isNotNull() & lc.isNotNull(), F.greatest(hl, hc, lc)).alias("true_range"),
        _rel_change(close, 3).alias("momentum_3"),
        _rel_change(close, 7).alias("momentum_7"),
        safe_div(volume, hl + F.lit(RANGE_EPS)).alias("liquidity_ratio"),
        safe_div(volume, F.col("market_cap") + F.lit(EPS)).alias("volume_to_market_cap"),
        finite_or_null(hl).alias("price_range"),
        safe_div(hl, close + F.lit(EPS)).alias("normalized_range"),
        finite_or_null(close - F.col("open")).alias("body_size"),
        F.when(F.col("market_cap").isNotNull(), F.log(F.col("market_cap") + F.lit(EPS))).alias("log_market_cap"),
        (F.unix_date("date") + F.lit(DAYS_TO_ORDINAL)).cast("bigint").alias("date_ordinal"),
        F.weekday("date").cast("bigint").alias("day_of_week"),
        F.weekofyear("date").cast("bigint").alias("week_of_year"),
        F.month("date").cast("bigint").alias("month"),
        F.year("date").cast("bigint").alias("year"),
        (F.row_number().over(w) - 1).cast("bigint").alias("days_since_listing"),
    ]
    return panel.select("*", *exprs)


def _over_frame(kind: str, column: str, first: int, last: int) -> Column:
    """What ``smoothing.over_frame`` gives, as a window expression."""
    frame = in_time().rowsBetween(first, last)
    found = (F.avg if kind == MEAN else F.stddev_samp)(column).over(frame)
    return F.when(F.count(column).over(frame) == last - first + 1, found) if kind == FULL_DEVIATION else found


def _combined(df: DataFrame) -> DataFrame:
    """Indicators made of several of ``FRAMES``."""
    return df.withColumns({
        "bollinger_bandwidth_20": safe_div(F.lit(4.0) * F.col("_close_std_20"), F.col("_close_ma_20") + F.lit(EPS)),
        "volume_zscore_7": safe_div(F.col("volume") - F.col("volume_ma_7"), F.col("_volume_std_7") + F.lit(EPS)),
        "volatility_ratio": safe_div(F.col("return_std_7"), F.col("return_std_30") + F.lit(EPS)),
    }).drop(*(name for name in FRAMES if name.startswith("_")))


def window_features(panel: DataFrame) -> DataFrame:
    """Every indicator except the recursive smoothers, appended to the panel."""
    return _combined(_row_features(panel).select("*", *(_over_frame(*frame).alias(name) for name, frame in FRAMES.items())))


def asset_features(panel: DataFrame) -> DataFrame:
    """All indicators, calendar fields and the label in store column order; no row is filtered."""
    # The smoothing pass uses the asset partitioning of the windows before it.
    return _combined(add_ema_rsi(_row_features(panel.select(*PANEL_COLUMNS)), frames=FRAMES)).select(*STORE_COLUMNS)


def drop_unlabeled(features: DataFrame) -> DataFrame:
    """Keep labeled rows: each asset loses its last 7 rows, an asset with fewer than 8 disappears."""
    return features.filter(F.col(TARGET).isNotNull())
