"""Profiling of the raw price file: report sections and the tables behind its figures.

Inputs are the lightly typed raw rows (``typed_raw_bars``): every raw row, repeats
included, names as spelled.  Profile order within a name is date ascending with
undated rows last, then file order.  Per-name look-backs go through
``sequence.previous_values`` so a dominant asset is split by day, never sent
whole to one task; everything else is a single aggregate with partial
aggregation before its shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volspark.functions.parsing import is_finite
from volspark.operators.sequence import previous_values
from volspark.sources.raw_bars import INGEST_ORDER

VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "market_cap"]
PROFILED_COLUMNS = [*VALUE_COLUMNS, "timestamp", "crypto_name", "date"]
TOP_N = 5
HIST_BINS = 100
DENSITY_POINTS = 200
SAMPLE_SIZE = 5000
SAMPLE_SEED = 42
EPS = 1e-9


def dataset_summary(typed: DataFrame) -> DataFrame:
    """Rows, distinct raw names and the date range."""
    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("crypto_name").alias("assets"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )


def _rank_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Top ``n`` rows of a small table with a 1-based rank (TakeOrderedAndProject, then numbering)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def missing_profile(typed: DataFrame) -> DataFrame:
    """The five columns with the highest share of NULLs (percent, half-even at 2 decimals)."""
    counts = typed.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in PROFILED_COLUMNS],
    )
    long = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
                            for c in PROFILED_COLUMNS])).alias("m"),
    ).select(
        F.col("m.column_name").alias("column_name"),
        F.bround(F.try_divide(F.col("m.missing") * F.lit(100.0), F.col("_rows")), 2).alias("missing_pct"),
    )
    ranked = _rank_top(long, [F.col("missing_pct").desc(), F.col("column_name").asc()], TOP_N)
    return ranked.select("rank", "column_name", "missing_pct")


def mean_volatility_ranking(typed: DataFrame) -> DataFrame:
    """Top five names by the mean of full 7-row deviations of simple returns (close forward-filled)."""
    seq = previous_values(typed.select("crypto_name", "date", INGEST_ORDER, "close"),
                          "crypto_name", "date", INGEST_ORDER, "close", k=7, forward_fill=True)
    # One column per close and per return keeps the arithmetic in generated code.
    seq = seq.select("crypto_name", *[F.get("_prev", F.lit(i)).alias(f"c{i}") for i in range(7)],
                     F.col("_cur").alias("c7"), (F.size("_prev") == 7).alias("full"))
    seq = seq.select("crypto_name", "full", *[
        (F.try_divide(f"c{i + 1}", f"c{i}") - F.lit(1.0)).alias(f"r{i}") for i in range(7)])
    returns = [F.col(f"r{i}") for i in range(7)]
    seq = seq.withColumn("mean_r", reduce(Column.__add__, returns) / F.lit(7.0))
    ss = reduce(Column.__add__, [(r - F.col("mean_r")) * (r - F.col("mean_r")) for r in returns])
    vol = F.when(reduce(Column.__and__, map(is_finite, returns), F.col("full")), F.sqrt(ss / F.lit(6.0)))
    per_asset = seq.select("crypto_name", vol.alias("v")).groupBy("crypto_name").agg(F.avg("v").alias("mean_vol"))
    ranked = _rank_top(per_asset, [F.col("mean_vol").desc_nulls_last(), F.col("crypto_name").asc()], TOP_N)
    return ranked.select("rank", "crypto_name", "mean_vol")


def _profile_rank() -> Column:
    """Sort key of profile order within a name: dated rows by date, undated last, then file order."""
    return F.struct(F.col("date").isNull().alias("undated"), F.col("date"), F.col(INGEST_ORDER))


def latest_market_cap(typed: DataFrame) -> DataFrame:
    """Per raw name, the last non-null cap in profile order (infinities and non-positive caps count)."""
    return typed.groupBy("crypto_name").agg(
        F.max_by(F.when(F.col("market_cap").isNotNull(), F.col("market_cap")),
                 F.when(F.col("market_cap").isNotNull(), _profile_rank())).alias("market_cap"))


def top_cap_price_trends(typed: DataFrame) -> DataFrame:
    """Close history (mean close per date) of the five names with the largest latest cap.

    The five names are a fixed-size set, so they are broadcast into a semi join.
    """
    caps = latest_market_cap(typed)
    top = caps.orderBy(F.col("market_cap").desc_nulls_last(), F.col("crypto_name").asc()).limit(TOP_N)
    picked = typed.filter(F.col("date").isNotNull()).join(F.broadcast(top.select("crypto_name")), "crypto_name", "left_semi")
    mean = F.avg("close")  # of inf and -inf: no number
    return picked.groupBy("crypto_name", "date").agg(F.when(~F.isnan(mean), mean).alias("close"))


def log_returns_by_name(typed: DataFrame) -> DataFrame:
    """Per raw name, ln(max(close, 1e-9)) minus the same for the previous row in profile order.

    The first row, NULL closes and non-finite results give no return.
    """
    seq = previous_values(typed.select("crypto_name", "date", INGEST_ORDER, "close"),
                          "crypto_name", "date", INGEST_ORDER, "close", k=1, forward_fill=False)
    prev = F.element_at(F.col("_prev"), 1)

    def ln_clip(c: Column) -> Column:
        return F.log(F.greatest(c, F.lit(EPS)))

    r = F.when(F.col("_cur").isNotNull() & (F.size("_prev") == 1) & prev.isNotNull(),
               ln_clip(F.col("_cur")) - ln_clip(prev))
    return seq.select(r.alias("log_return")).filter(is_finite("log_return"))


def _return_range(returns: DataFrame) -> dict:
    row = returns.agg(
        F.count(F.lit(1)).alias("n"), F.min("log_return").alias("lo"), F.max("log_return").alias("hi"),
        F.stddev_samp("log_return").alias("s")).first()
    return row.asDict()


def _hist_edges(stats: dict) -> tuple[float | None, float | None]:
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return None, None
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def return_histogram(spark: SparkSession, returns: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Counts of returns in ``bins`` equal-width bins; the maximum falls in the last bin.

    The range comes from one aggregate (a single row); the bin of each return is
    computed in place and corrected against the bin edges, so values on an edge
    land where the half-open definition puts them.
    """
    lo, hi = _hist_edges(_return_range(returns))
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_lo"),
                           F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    x = F.col("log_return")
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1))

    def edge(i: Column) -> Column:
        return F.when(i >= F.lit(bins), F.lit(hi)).otherwise(F.lit(lo) + i * F.lit(width))

    down = F.when(x < edge(guess), guess - 1).otherwise(guess)
    idx = F.when((down < F.lit(bins - 1)) & (x >= edge(down + 1)), down + 1).otherwise(down)
    counts = returns.select((idx + 1).cast("bigint").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
            F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def return_density(spark: SparkSession, returns: DataFrame, points: int = DENSITY_POINTS,
                   bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density of the returns on ``points`` evenly spaced values, on the count scale.

    Bandwidth is Scott's rule, h = s * n^(-1/5).  All points are summed in one
    pass: one aggregate holds a running kernel sum per point, so the returns are
    read once and never paired with the grid row by row.
    """
    stats = _return_range(returns)
    n, lo, hi, s = stats["n"], stats["lo"], stats["hi"], stats["s"]
    grid_ids = list(range(points))
    if not n or lo is None or s is None or s == 0:
        return spark.createDataFrame(
            [(i + 1, None if lo is None else float(lo + (hi - lo) * i / (points - 1)), None) for i in grid_ids],
            "point bigint, x double, density double")
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    xs = [i * step + lo for i in grid_ids]
    xs[-1] = hi
    hist_lo, hist_hi = _hist_edges(stats)
    w = (hist_hi - hist_lo) / bins
    x = F.col("log_return")
    inv = 1.0 / math.sqrt(2.0 * math.pi)
    sums = returns.agg(*[
        F.sum(F.exp(F.lit(-0.5) * F.pow((F.lit(g) - x) / F.lit(h), 2))).alias(f"k{i}")
        for i, g in enumerate(xs)
    ])
    scale = w / h * inv
    long = sums.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("point"), F.lit(g).alias("x"),
                 (F.col(f"k{i}") * F.lit(scale)).alias("density"))
        for i, g in enumerate(xs)
    ])).alias("p"))
    return long.select("p.point", "p.x", "p.density")


def correlation_matrix(typed: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of the six value columns, over pairwise finite rows.

    ``regr_*`` aggregates skip rows where either side is NULL, which gives the
    pairwise complete rows; a zero variance or fewer than two rows gives NULL.
    """
    finite = typed.select(*[F.when(is_finite(c), F.col(c)).alias(c) for c in VALUE_COLUMNS])
    aggs = []
    for i, a in enumerate(VALUE_COLUMNS):
        for b in VALUE_COLUMNS[i:]:
            ya, xb = F.col(a), F.col(b)
            aggs += [
                F.regr_sxy(ya, xb).alias(f"sxy_{a}_{b}"),
                F.regr_sxx(ya, xb).alias(f"sxx_{a}_{b}"),
                F.regr_syy(ya, xb).alias(f"syy_{a}_{b}"),
                F.regr_count(ya, xb).alias(f"n_{a}_{b}"),
            ]
    sums = finite.agg(*aggs)
    cells = []
    for i, a in enumerate(VALUE_COLUMNS):
        for j, b in enumerate(VALUE_COLUMNS):
            p, q = (a, b) if i <= j else (b, a)
            sxx, syy, sxy = F.col(f"sxx_{p}_{q}"), F.col(f"syy_{p}_{q}"), F.col(f"sxy_{p}_{q}")
            defined = (F.col(f"n_{p}_{q}") >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if a == b else F.try_divide(sxy, F.sqrt(sxx * syy))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.when(defined, r).alias("r")))
    return sums.select(F.explode(F.array(*cells)).alias("c")).select("c.col_a", "c.col_b", "c.r")


def volume_cap_sample(typed: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(size, n) rows, uniformly without replacement, reproducible on any layout.

    Each row gets a seeded 64-bit hash of its ingest order; the ``size`` smallest
    hashes win (ties by ingest order).  Top-k runs per partition and merges, so
    no more than ``size`` rows per partition ever move.
    """
    ranked = typed.select(
        INGEST_ORDER, "crypto_name", "market_cap", "volume",
        F.xxhash64(F.lit(seed), F.col(INGEST_ORDER)).alias("_h"))
    return ranked.orderBy("_h", INGEST_ORDER).limit(size).select(INGEST_ORDER, "crypto_name", "market_cap", "volume")


def _format_count(c: Column) -> Column:
    return F.format_number(c, 0)


def report_rows(summary: DataFrame, missing: DataFrame, ranking: DataFrame) -> DataFrame:
    """Report lines (section, rank, item, value as text) from the three profile tables."""
    s = summary.select(F.explode(F.array(
        F.struct(F.lit(1).cast("bigint").alias("rank"), F.lit("observations").alias("item"),
                 _format_count(F.col("rows")).alias("value")),
        F.struct(F.lit(2).cast("bigint").alias("rank"), F.lit("assets").alias("item"),
                 F.col("assets").cast("string").alias("value")),
        F.struct(F.lit(3).cast("bigint").alias("rank"), F.lit("start_date").alias("item"),
                 F.date_format("start_date", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit(4).cast("bigint").alias("rank"), F.lit("end_date").alias("item"),
                 F.date_format("end_date", "yyyy-MM-dd").alias("value")),
    )).alias("r")).select(F.lit("summary").alias("section"), "r.rank", "r.item", "r.value")
    m = missing.select(F.lit("missing").alias("section"), "rank", F.col("column_name").alias("item"),
                       F.col("missing_pct").cast("string").alias("value"))
    v = ranking.select(F.lit("volatility").alias("section"), "rank", F.col("crypto_name").alias("item"),
                       F.regexp_replace(F.format_number(F.col("mean_vol"), 4), ",", "").alias("value"))
    return s.unionByName(m).unionByName(v)
