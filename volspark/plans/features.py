"""Cleaning and feature jobs over a data folder's raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volspark import tables
from volspark.operators import cleaning, indicators
from volspark.operators.smoothing import add_ema_rsi

KEYS = ["crypto_name", "date"]


def load_raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_bars(spark, folder)


def typed_raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.typed_raw_bars(tables.raw_bars(spark, folder))


def normalize_asset_names(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_asset_names(tables.raw_bars(spark, folder))


def coerce_bar_values(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_bar_values(tables.raw_bars(spark, folder))


def first_bar_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.first_bar_per_day(coerce_bar_values(spark, folder))


def interpolate_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    deduped = cleaning.dedupe_first_in_file(coerce_bar_values(spark, folder))
    return cleaning.interpolate_bar_gaps(deduped)


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_bars(tables.raw_bars(spark, folder))


def asset_features(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.asset_features(clean_bars(spark, folder))


def _window_columns(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return indicators.window_features(clean_bars(spark, folder)).select(*KEYS, *columns)


def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, ["log_return", "pct_change_close"])


def true_range_atr(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, ["true_range", "atr_14"])


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    cols = [f"close_ma_{n}" for n in indicators.ROLLING_WINDOWS]
    cols += [f"close_std_{n}" for n in indicators.ROLLING_WINDOWS]
    cols += [f"volume_ma_{n}" for n in indicators.ROLLING_WINDOWS]
    return _window_columns(spark, folder, cols)


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    cols = [f"return_std_{n}" for n in indicators.ROLLING_WINDOWS] + ["volatility_ratio"]
    return _window_columns(spark, folder, cols)


def bollinger_bandwidth(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, ["bollinger_bandwidth_20"])


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, ["momentum_3", "momentum_7"])


def volume_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, ["volume_zscore_7"])


def liquidity_features(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, ["liquidity_ratio", "volume_to_market_cap", "liquidity_trend_5"])


def range_features(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, ["price_range", "normalized_range", "body_size", "log_market_cap"])


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, list(indicators.INTEGER_FEATURES))


def forward_volatility_label(spark: SparkSession, folder: str) -> DataFrame:
    return _window_columns(spark, folder, [indicators.TARGET])


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    panel = clean_bars(spark, folder).select("crypto_name", "date", "close")
    return add_ema_rsi(panel).select(*KEYS, "ema_12", "ema_26", "macd")


def rsi_14(spark: SparkSession, folder: str) -> DataFrame:
    panel = clean_bars(spark, folder).select("crypto_name", "date", "close")
    return add_ema_rsi(panel).select(*KEYS, "rsi_14")


def labeled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The feature store's rows without the recursive indicators (EMA, MACD, RSI).

    Plain window expressions only, so Spark computes just the columns that a query selects
    and filters on the asset before any window.
    """
    return indicators.drop_unlabeled(indicators.window_features(clean_bars(spark, folder)))


def labeled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the feature store holds, before writing: labeled rows of asset_features."""
    return indicators.drop_unlabeled(asset_features(spark, folder))
