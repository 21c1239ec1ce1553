"""Audit of the raw price file: what cleaning drops, overrides and fills.

Rows without a date, and rows that repeat an (asset, date) seen earlier in the file, are
dropped.  Equal copies are counted first and compared once, so a day sent thousands of times
costs as much as its distinct versions, and no row is joined with its day's first one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volspark.functions.parsing import parse_date
from volspark.operators.cleaning import VALUE_COLUMNS
from volspark.sources.raw_bars import INGEST_ORDER


def bar_days(coerced: DataFrame) -> DataFrame:
    """Per (asset, date), one group without a date included: its rows, the first row and its values.

    ``alike`` counts the rows whose six values equal the first row's, NULLs being equal.
    """
    versions = coerced.groupBy("crypto_name", "date", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("alike"), F.min("row_id").alias("row_id"))
    return versions.groupBy("crypto_name", "date").agg(
        F.sum("alike").alias("copies"), F.min("row_id").alias("first_row"),
        *[F.min_by(c, "row_id").alias(c) for c in ["alike", *VALUE_COLUMNS]])


def dropped_rows(raw: DataFrame, days: DataFrame) -> DataFrame:
    """The raw rows that cleaning drops, as text, with the ``reason``: 'undated' or 'repeated'."""
    kept = days.filter(F.col("date").isNotNull()).select(F.col("first_row").alias(INGEST_ORDER))
    reason = F.when(parse_date("date").isNull(), F.lit("undated")).otherwise(F.lit("repeated"))
    return raw.join(kept, INGEST_ORDER, "left_anti").withColumn("reason", reason).withColumnRenamed(
        INGEST_ORDER, "row_id")


def asset_audit(days: DataFrame) -> DataFrame:
    """One row per asset: rows dropped by reason, rows kept, values filled, and days without a bar.

    Gap filling reaches every missing value of a column unless the asset has none at all in
    it, so counts tell what it fills.
    """
    dated = F.col("date").isNotNull()

    def missing_values(has_values: bool) -> Column:
        return reduce(Column.__add__, (
            F.when((F.count(c) > 0) == F.lit(has_values), F.count_if(dated & F.col(c).isNull())).otherwise(F.lit(0))
            for c in VALUE_COLUMNS))

    return days.groupBy("crypto_name").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.when(dated, 0).otherwise(F.col("copies"))).alias("undated_rows"),
        F.sum(F.when(dated, F.col("copies") - 1).otherwise(0)).alias("repeated_rows"),
        F.sum(F.when(dated, F.col("copies") - F.col("alike")).otherwise(0)).alias("conflicting_rows"),
        F.count("date").alias("clean_rows"),
        missing_values(True).alias("filled_values"),
        missing_values(False).alias("unfilled_values"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.date_diff(F.max("date"), F.min("date")) + 1 - F.count("date")).alias("missing_days"))
