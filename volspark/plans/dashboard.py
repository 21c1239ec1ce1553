"""Dashboard jobs over stored forecasts, saved views and the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volspark import tables
from volspark.operators import monitor, views
from volspark.plans.features import labeled_bars


def latest_forecast_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.latest_forecast_per_asset(tables.forecasts(spark, folder))


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.risk_bands(latest_forecast_per_asset(spark, folder))


def compact_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.compact_market_cap(latest_forecast_per_asset(spark, folder))


def market_snapshot(spark: SparkSession, folder: str, threshold: float = monitor.DEFAULT_THRESHOLD) -> DataFrame:
    return monitor.market_snapshot(latest_forecast_per_asset(spark, folder), threshold)


def alert_breaches(spark: SparkSession, folder: str, threshold: float = monitor.DEFAULT_THRESHOLD,
                   focus_mode: str = monitor.ALL_ASSETS) -> DataFrame:
    return monitor.alert_breaches(latest_forecast_per_asset(spark, folder), threshold, focus_mode)


def alert_episodes(spark: SparkSession, folder: str, threshold: float = monitor.DEFAULT_THRESHOLD) -> DataFrame:
    """Every spell that an asset spent at high alert, and whether its volatility then was high."""
    return monitor.alert_episodes(tables.forecasts(spark, folder), labeled_bars(spark, folder), threshold)


def large_caps_focus(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.large_caps_focus(latest_forecast_per_asset(spark, folder))


def smaller_caps_focus(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.smaller_caps_focus(latest_forecast_per_asset(spark, folder))


def watchlist(spark: SparkSession, folder: str, focus_mode: str = monitor.ALL_ASSETS) -> DataFrame:
    return monitor.watchlist(latest_forecast_per_asset(spark, folder), focus_mode)


def asset_history(spark: SparkSession, folder: str, asset: str = monitor.DEFAULT_ASSET,
                  horizon: int = monitor.DEFAULT_HORIZON) -> DataFrame:
    return monitor.asset_history(labeled_bars(spark, folder), tables.forecasts(spark, folder), asset, horizon)


def predicted_vs_realized(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.predicted_vs_realized(asset_history(spark, folder))


def recent_rows(spark: SparkSession, folder: str) -> DataFrame:
    return monitor.recent_rows(asset_history(spark, folder))


def view_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    return views.view_watchlists(tables.views(spark, folder), latest_forecast_per_asset(spark, folder))


def view_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return views.view_alert_counts(tables.views(spark, folder), latest_forecast_per_asset(spark, folder))


def view_drilldowns(spark: SparkSession, folder: str) -> DataFrame:
    return views.view_drilldowns(tables.views(spark, folder), labeled_bars(spark, folder), tables.forecasts(spark, folder))
