"""Feature store jobs: build (clean, indicators, label, write), read back, and store metadata."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volspark import tables
from volspark.plans import features
from volspark.publishing import content_key, publish, published
from volspark.session import run_folder
from volspark.sources import feature_store

log = logging.getLogger(__name__)

CATEGORICAL = "crypto_name"
# Raised whenever indicators or cleaning rules change, so that stores written before are built anew.
STORE_FORMAT = 1
EXCLUDED_INPUTS = {"future_volatility_7d", "high_volatility", "label_threshold"}
NON_INPUTS = {"date", "timestamp"}


def build_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store from the folder's raw bars, in place of any earlier store of the folder, and read it back.

    Logs the row count and date range of the written store (one aggregate over
    the Parquet footers and the date column).
    """
    return _build(spark, folder, content_key(spark, tables.table_path(folder, "price_bars")))


def _build(spark: SparkSession, folder: str, content: str) -> DataFrame:
    path = run_folder(spark, "feature-store")
    feature_store.write_feature_store(features.labeled_features(spark, folder), path)
    publish(spark, _name(folder), path, content)
    store = feature_store.read_feature_store(spark, path)
    summary = store.agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("start"), F.max("date").alias("end")).first()
    log.info("feature store %s: %s rows, %s -> %s", path, summary["rows"], summary["start"], summary["end"])
    return store


def _name(folder: str) -> str:
    return f"feature-store {STORE_FORMAT}:{tables.table_path(folder, 'price_bars')}"


def current_store(spark: SparkSession, folder: str) -> DataFrame | None:
    """The folder's written store, or None if there is none of the present price files."""
    path = published(spark, _name(folder), content_key(spark, tables.table_path(folder, "price_bars")))
    return feature_store.read_feature_store(spark, path) if path else None


def read_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's written store in its own column order and types; built first if the price files are new or changed."""
    found = current_store(spark, folder)
    return build_feature_store(spark, folder) if found is None else found


def model_inputs(schema: T.StructType) -> list[tuple[str, str]]:
    """Model inputs of a store schema: every numeric column except labels, plus the asset name.

    Helper columns (names starting with '_') and the split position are never inputs.
    """
    out = []
    for f in schema.fields:
        if f.name in EXCLUDED_INPUTS or f.name in NON_INPUTS or f.name.startswith("_") or f.name == "position":
            continue
        if isinstance(f.dataType, T.NumericType):
            out.append((f.name, "numeric"))
    out.append((CATEGORICAL, "categorical"))
    return out


def model_feature_list(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs of the models, by the columns of the written store."""
    schema = read_feature_store(spark, folder).schema
    return spark.createDataFrame(model_inputs(schema), "feature string, kind string")


def asset_list(spark: SparkSession, folder: str) -> DataFrame:
    return features.labeled_bars(spark, folder).select("crypto_name").distinct().orderBy("crypto_name")
