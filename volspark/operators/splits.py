"""Time-ordered splits, folds and labels over the feature store.

Positions in (date, asset) order are computed without a global window: rows
are range-partitioned on the order key (balanced by sampling, so one busy date
does not land in one task), numbered inside each partition, and offset by the
running total of the partition sizes - a table with one row per partition.
The numbered table is checkpointed so every later use sees the same positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volspark.session import materialize

TARGET = "future_volatility_7d"
DEFAULT_TEST_SIZE = 0.2
N_FOLDS = 5
DEFAULT_QUANTILE = 0.8
APPROX_ACCURACY = 10_000  # rank error at most rows / 10,000


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append a dense 0-based ``name`` following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0"))
    offsets = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: a bounded table, safe to broadcast.
    out = ranged.join(F.broadcast(offsets.select("_part", "_base", "_mid0")), "_part")
    return out.withColumn(name, (F.col("_base") + F.col("_mid") - F.col("_mid0")).cast("bigint")).drop(
        "_part", "_mid", "_mid0", "_base")


def train_rows(n: int, test_size: float = DEFAULT_TEST_SIZE) -> int:
    return int(math.floor(n * (1.0 - test_size)))


def chronological_split(store: DataFrame, test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Every store row with its position in (date, asset) order and 'train' or 'test'."""
    positioned = with_global_position(store, [F.col("date").asc(), F.col("crypto_name").asc()])
    n = positioned.count()
    cut = train_rows(n, test_size)
    return positioned.withColumn("split", F.when(F.col("position") < F.lit(cut), F.lit("train")).otherwise(F.lit("test")))


def in_training(keys: DataFrame, test_size: float = DEFAULT_TEST_SIZE) -> Column:
    """Whether a store row is among the earliest ``1 - test_size`` of the rows with these ``date`` and ``crypto_name``.

    Only the keys are ordered; the rows themselves are then told apart by the first test key.
    """
    order = [F.col("date").asc(), F.col("crypto_name").asc()]
    ordered = with_global_position(keys.select("date", "crypto_name"), order)
    first = ordered.filter(F.col("position") == train_rows(ordered.count(), test_size)).first()
    if first is None:
        return F.lit(True)
    same_day = (F.col("date") == first["date"]) & (F.col("crypto_name") < first["crypto_name"])
    return (F.col("date") < first["date"]) | same_day


def validate_test_size(test_size: float, lo: float = 0.05, hi: float = 0.5) -> float:
    if not (lo <= test_size <= hi):
        raise ValueError(f"test_size must be between {lo} and {hi}, got {test_size}")
    return test_size


def validate_quantile(q: float) -> float:
    if not (0.5 < q < 1.0):
        raise ValueError(f"quantile must be strictly between 0.5 and 1, got {q}")
    return q


def fold_bounds(m: int, n_folds: int = N_FOLDS) -> list[tuple[int, int, int, int]]:
    """Expanding folds over ``m`` training rows: (fold, train_end, valid_start, valid_end)."""
    s = m // (n_folds + 1)
    out = []
    for i in range(n_folds):
        start = m - (n_folds - i) * s
        out.append((i, start, start, start + s))
    return out


def time_series_folds(spark: SparkSession, m: int, n_folds: int = N_FOLDS) -> DataFrame:
    return spark.createDataFrame(fold_bounds(m, n_folds), "fold bigint, train_end bigint, valid_start bigint, valid_end bigint")


def exact_quantile(values: DataFrame, column: str, q: float) -> float | None:
    """Linearly interpolated q-quantile at rank q*(n-1), from global positions of the sorted values."""
    vals = values.select(column).filter(F.col(column).isNotNull())
    n = vals.count()
    if n == 0:
        return None
    rank = q * (n - 1)
    lo, hi = int(math.floor(rank)), int(math.ceil(rank))
    positioned = with_global_position(vals.withColumn("_tie", F.monotonically_increasing_id()),
                                      [F.col(column).asc(), F.col("_tie").asc()], "_pos")
    picked = {r["_pos"]: r[column] for r in positioned.filter(F.col("_pos").isin(lo, hi)).collect()}
    a, b = picked[lo], picked[hi]
    return float(a + (b - a) * (rank - lo))


def quantile_label(store: DataFrame, q: float = DEFAULT_QUANTILE, threshold: float | None = None) -> DataFrame:
    """high_volatility = 1 when the label is at or above its global q-quantile (over all store rows)."""
    validate_quantile(q)
    if threshold is None:
        threshold = exact_quantile(store, TARGET, q)
    t = F.lit(threshold).cast("double")
    return store.withColumn("label_threshold", t).withColumn(
        "high_volatility", F.when(F.col(TARGET) >= t, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))


def approx_label_threshold(store: DataFrame, q: float = DEFAULT_QUANTILE) -> DataFrame:
    """Streaming-sketch quantile (one pass, bounded memory) and the rows at or above it."""
    labels = store.select(F.col(TARGET).alias("y")).filter(F.col("y").isNotNull())
    stats = labels.agg(F.count(F.lit(1)).alias("rows"),
                       F.percentile_approx("y", q, APPROX_ACCURACY).alias("label_threshold"))
    rows, threshold = stats.first()  # the sketch may differ in another run: one run serves all columns
    positives = labels.filter(F.col("y") >= F.lit(threshold)).count() if threshold is not None else 0
    return store.sparkSession.createDataFrame(
        [(rows, threshold, positives)], "rows bigint, label_threshold double, positives bigint")
