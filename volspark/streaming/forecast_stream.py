"""Keep the latest-forecast snapshot per asset from a stream of stored forecasts.

A streaming aggregation keeps, per asset, the maximum of (as_of_date,
scored_at, forecast_id, ...) in the checkpointed state store, so a late row
with an older date or scoring time never replaces a newer one.  Updated assets
are put into the snapshot table each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volspark.functions.parsing import finite_or_null
from volspark.session import materialize
from volspark.streaming import asset_tables

FORECAST_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType()), T.StructField("run_date", T.DateType()),
    T.StructField("crypto_name", T.StringType()), T.StructField("as_of_date", T.DateType()),
    T.StructField("predicted_volatility", T.DoubleType()), T.StructField("market_cap", T.DoubleType()),
    T.StructField("model_name", T.StringType()), T.StructField("scored_at", T.TimestampType()),
])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("crypto_name", T.StringType()), T.StructField("as_of_date", T.DateType()),
    T.StructField("scored_at", T.TimestampType()), T.StructField("forecast_id", T.LongType()),
    T.StructField("predicted_volatility", T.DoubleType()), T.StructField("market_cap", T.DoubleType()),
])


def start_forecast_stream(spark: SparkSession, landing: str, snapshot_path: str, checkpoint: str,
                          files_per_batch: int = 1000):
    source = spark.readStream.schema(FORECAST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    latest = source.groupBy("crypto_name").agg(F.max(F.struct(
        "as_of_date", "scored_at", "forecast_id", "predicted_volatility", "market_cap")).alias("b"))

    def apply(batch: DataFrame, _epoch: int) -> None:
        rows = materialize(batch.select("crypto_name", "b.*").select(*SNAPSHOT_SCHEMA.fieldNames()))
        asset_tables.put(rows, rows.select("crypto_name"), snapshot_path)

    return (latest.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    s = asset_tables.current(spark, snapshot_path, SNAPSHOT_SCHEMA)
    pv = F.col("predicted_volatility")
    return s.select("crypto_name", "as_of_date", "forecast_id", F.when(~F.isnan(pv), pv).alias("predicted_volatility"),
                    finite_or_null(F.col("market_cap")).alias("market_cap"))
