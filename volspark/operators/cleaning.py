"""From raw text bars to the clean daily panel.

Steps, in the order that matters for the result:

1. parse dates, times and numbers; non-numbers and infinities become NULL;
2. normalize the asset key (edge white space stripped, missing name -> 'nan');
3. deduplicate (asset, day): the first row in file order wins, even with bad values;
4. volume and market cap at or below zero become NULL;
5. per asset, fill NULLs linearly by row position in date order (undated row last),
   edges by the nearest value;
6. drop the undated row.

Scale notes.  Deduplication is a hash aggregate on (asset, day) with map-side
partial aggregation, so an asset whose feed repeats a day many times (intraday
snapshots) is reduced before any shuffle and spread over all reducers by day.
After it, an asset holds at most one row per calendar day, which bounds every
per-asset window partition by the length of the date range, however large the
table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from volspark.functions.parsing import (
    asset_key,
    finite_or_null,
    parse_date,
    parse_decimal,
    parse_number,
    parse_utc_timestamp,
    positive_or_null,
    raw_asset_name,
)
from volspark.sources.raw_bars import INGEST_ORDER

VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "market_cap"]
KEY = "crypto_name"
PANEL_COLUMNS = ["crypto_name", "date", "timestamp", *VALUE_COLUMNS]


def in_time(key: str = KEY) -> WindowSpec:
    """An asset's rows by date.  Spark sorts once for all windows whose order is the same, place of nulls included."""
    return Window.partitionBy(key).orderBy(F.col("date").asc_nulls_last())


def typed_raw_bars(raw: DataFrame) -> DataFrame:
    """Light typing for profiling: no stripping, deduplication, masking or filling.

    The raw name is kept (NULL becomes 'nan'); infinities are kept; NaN and other
    text become NULL; zero and negative values are kept.
    """
    return raw.select(
        F.col(INGEST_ORDER),
        raw_asset_name("crypto_name").alias("crypto_name"),
        parse_date("date").alias("date"),
        parse_utc_timestamp("timestamp").alias("timestamp"),
        *[parse_decimal(c, keep_infinity=True).alias(c) for c in VALUE_COLUMNS],
    )


def normalize_asset_names(raw: DataFrame) -> DataFrame:
    """One row per distinct raw name spelling with its cleaned key and row count."""
    return (
        raw.groupBy(F.col("crypto_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_name", asset_key("raw_name").alias("crypto_name"), "rows")
    )


def coerce_bar_values(raw: DataFrame) -> DataFrame:
    """Parse and mask every raw row; nothing is dropped or deduplicated.

    The texts are parsed in a step of their own, so that the masks, which name a number several times, parse it once.
    """
    parsed = raw.select(
        F.col(INGEST_ORDER).alias("row_id"),
        asset_key("crypto_name").alias("crypto_name"),
        parse_date("date").alias("date"),
        parse_utc_timestamp("timestamp").alias("timestamp"),
        *[parse_number(c).alias(c) for c in VALUE_COLUMNS],
    )
    return parsed.select(
        "row_id", "crypto_name", "date", "timestamp",
        *[finite_or_null(c).alias(c) for c in ["open", "high", "low", "close"]],
        *[positive_or_null(finite_or_null(c)).alias(c) for c in ["volume", "market_cap"]],
    )


def first_bar_per_day(coerced: DataFrame) -> DataFrame:
    """Per (asset, day) - all undated rows of an asset forming one group - the first row and copy count."""
    return coerced.groupBy("crypto_name", "date").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("copies"))


def dedupe_first_in_file(coerced: DataFrame) -> DataFrame:
    """Keep, per (asset, day), every value of the row that comes first in file order.

    ``min_by`` per column keeps fixed-width aggregation buffers, so the plan stays
    a hash aggregate with partial aggregation before the shuffle.
    """
    carried = ["timestamp", *VALUE_COLUMNS]
    return coerced.groupBy("crypto_name", "date").agg(
        F.min("row_id").alias("row_id"),
        *[F.min_by(c, "row_id").alias(c) for c in carried],
    )


def _nearest(column: str, position: str, window: WindowSpec) -> list[Column]:
    """The column's last value up to each row of the window, and that value's position."""
    value = F.col(column)
    return [F.last(value, ignorenulls=True).over(window), F.last(F.when(value.isNotNull(), F.col(position)), ignorenulls=True).over(window)]


def _fill_linear(column: str) -> Column:
    """Linear fill by row position between the nearest non-null rows; edges take the nearest value.

    ``_left`` is the number of rows from a row to the asset's end, itself included; it falls by one from row to row.
    """
    v, v0, left0, v1, left1 = (F.col(name) for name in (column, *(f"_{column}_{part}" for part in ("v0", "left0", "v1", "left1"))))
    slope = F.try_divide(v1 - v0, left0 - left1)
    return (
        F.when(v.isNotNull(), v)
        .when(left0.isNull(), v1)
        .when(left1.isNull(), v0)
        .otherwise(v0 + slope * (left0 - F.col("_left")))
        .alias(column)
    )


def interpolate_bar_gaps(deduped: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per asset, fill NULL values linearly by row position in date order (undated row last).

    Dates and their gaps are ignored; a column NULL on every row of an asset stays
    NULL.  Forward then backward fill, if applied afterwards,
    would change nothing once every gap is interpolated, so there is none.
    The position and the two running frames are computed once and shared by all
    six columns: one descending and one ascending sort per asset partition.  The ascending
    one comes last, as the indicators need the same order and then sort no more.
    """
    carry = list(carry or [])
    rows = Window.unboundedPreceding, Window.currentRow
    backward = Window.partitionBy(KEY).orderBy(F.col("date").desc_nulls_first())
    found = deduped.select(KEY, "date", *carry, *VALUE_COLUMNS, F.row_number().over(backward).alias("_left"))
    for window, *parts in (backward, "v1", "left1"), (in_time(), "v0", "left0"):
        found = found.select("*", *(
            column.alias(f"_{c}_{part}") for c in VALUE_COLUMNS for part, column in zip(parts, _nearest(c, "_left", window.rowsBetween(*rows)))))
    return found.select(KEY, "date", *carry, *map(_fill_linear, VALUE_COLUMNS))


def clean_bars(raw: DataFrame) -> DataFrame:
    """The clean daily panel: one row per (asset, date), typed, deduplicated, masked and gap-filled."""
    deduped = dedupe_first_in_file(coerce_bar_values(raw))
    filled = interpolate_bar_gaps(deduped, carry=["timestamp"])
    return filled.filter(F.col("date").isNotNull()).select(*PANEL_COLUMNS)
