"""Locations of the input tables inside a data folder.

A data folder holds one Parquet table per name: ``price_bars`` (raw daily
price file as text), ``vol_forecasts`` (stored model forecasts) and
``watch_views`` (saved dashboard settings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volspark.sources.raw_bars import load_raw_bars


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    return load_raw_bars(spark, table_path(folder, "price_bars"))


def forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "vol_forecasts"))


def views(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "watch_views"))
