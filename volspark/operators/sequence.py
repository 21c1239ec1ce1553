"""Look-back over a key's rows in file order, without putting a hot key in one task.

Raw profiling reads every raw row, repeats included, and one asset may hold a
large share of the file.  A plain ``Window.partitionBy(asset)`` would send all
of that asset's rows to a single task.  Instead, rows are cut into chunks that
are contiguous in the key's order:

* a dated row's chunk is (key, date) - bounded by the key's rows on one day;
* undated rows (sorted last) are cut by ``ingest_order`` into fixed-size ranges
  of the file.

Each chunk is summarized by a small aggregate: its last non-null value and the
values of its last ``k`` rows.  A window over the chunk table (one row per
chunk, so at most one per day per key plus a few undated ranges) carries the
last non-null value forward and gathers the ``k`` rows that precede each chunk.
Joining that halo back to the rows gives every row its ``k`` predecessors, with
windows bounded by chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDATED_RANGE = 1 << 24  # file rows per chunk of undated rows


# Stands in for the missing date of undated chunks so chunk keys have no NULLs;
# the undated flag in the key keeps such chunks apart from a real day.
_UNDATED_DAY = "9999-12-31"


def _chunk_columns(date_col: str, order_col: str) -> list[Column]:
    undated = F.col(date_col).isNull()
    return [
        undated.alias("_c_undated"),
        F.coalesce(F.col(date_col), F.lit(_UNDATED_DAY).cast("date")).alias("_c_date"),
        F.when(undated, F.floor(F.col(order_col) / F.lit(UNDATED_RANGE))).otherwise(F.lit(0))
        .cast("bigint").alias("_c_part"),
    ]


def previous_values(
    df: DataFrame,
    key: str,
    date_col: str,
    order_col: str,
    value_col: str,
    k: int,
    forward_fill: bool,
) -> DataFrame:
    """Append ``_prev`` (array of the ``k`` preceding values, oldest first) and ``_cur``.

    The order within ``key`` is (date ascending with NULL last, then ``order_col``).
    With ``forward_fill`` each value is first replaced by the last non-null value
    at or before it in that order; ``_cur`` is the row's (filled) value.
    Rows before the first ``k`` of a key see a shorter array.
    """
    chunk_key = [key, "_c_undated", "_c_date", "_c_part"]
    rows = df.select("*", *_chunk_columns(date_col, order_col))
    v = F.col(value_col)
    in_chunk = Window.partitionBy(*chunk_key).orderBy(order_col)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if forward_fill:
        rows = rows.withColumn("_local", F.last(v, ignorenulls=True).over(running))
    else:
        rows = rows.withColumn("_local", v)
    rows = rows.withColumn("_rn_desc", F.row_number().over(
        Window.partitionBy(*chunk_key).orderBy(F.col(order_col).desc())))

    tails = (
        rows.filter(F.col("_rn_desc") <= k)
        .groupBy(*chunk_key)
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col("_local").alias("v"))))
            .alias("_tail"),
            F.max_by(F.col("_local"), F.col(order_col)).alias("_last"),
        )
    )
    chunk_order = Window.partitionBy(key).orderBy("_c_undated", "_c_date", "_c_part")
    before = chunk_order.rowsBetween(Window.unboundedPreceding, -1)
    if forward_fill:
        tails = tails.withColumn("_carry", F.last("_last", ignorenulls=True).over(before))
        filled_tail = F.transform("_tail", lambda s: F.coalesce(s["v"], F.col("_carry")))
    else:
        tails = tails.withColumn("_carry", F.lit(None).cast(df.schema[value_col].dataType))
        filled_tail = F.transform("_tail", lambda s: s["v"])
    tails = tails.withColumn("_tail_v", filled_tail)
    gathered = F.flatten(F.collect_list("_tail_v").over(chunk_order.rowsBetween(-k, -1)))
    halo = tails.select(
        *chunk_key, "_carry",
        F.slice(gathered, F.greatest(F.size(gathered) - F.lit(k - 1), F.lit(1)), k).alias("_halo"),
    )

    # Rows keep their partitioning by chunk key, so only the small halo table moves.
    joined = rows.join(halo, chunk_key, "left")
    if forward_fill:
        cur = F.coalesce(F.col("_local"), F.col("_carry"))
    else:
        cur = F.col("_local")
    joined = joined.withColumn("_cur", cur)
    # collect_list skips NULLs, so carry positions explicitly: wrap each value in a struct.
    local_prev = F.transform(
        F.collect_list(F.struct(F.col("_cur").alias("v"))).over(in_chunk.rowsBetween(-k, -1)),
        lambda s: s["v"],
    )
    both = F.concat(F.coalesce(F.col("_halo"), F.array().cast(f"array<{df.schema[value_col].dataType.simpleString()}>")), local_prev)
    prev = F.slice(both, F.greatest(F.size(both) - F.lit(k - 1), F.lit(1)), k)
    return joined.withColumn("_prev", prev).drop(
        "_c_undated", "_c_date", "_c_part", "_local", "_rn_desc", "_carry", "_halo")
