"""Reading the raw daily price file with every value kept as text.

Two inputs carry the same content: a Parquet table of text columns with an
exporter's ``row_id`` index, and a CSV file with a header row.  Both come out
with the same column names, every value as the exact stored string, and an
``ingest_order`` bigint that increases strictly with file order.  File order
matters downstream: the first copy of a repeated (asset, day) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_COLUMNS = ["open", "high", "low", "close", "volume", "market_cap", "timestamp", "crypto_name", "date"]
INGEST_ORDER = "ingest_order"


def normalize_header(names: list[str]) -> tuple[list[str], bool]:
    """Header rule of the raw file.

    Names lose edge white space; a first column whose name is empty or starts
    with 'unnamed' (any case) is an index column and is dropped; ``marketCap``
    becomes ``market_cap``.  Spark names an empty header ``_c0``, which counts
    as empty.  Returns the new names and whether the first column is dropped.
    """
    stripped = [n.strip() for n in names]
    first = stripped[0] if stripped else None
    drop_first = first is not None and (first == "" or first == "_c0" or first.lower().startswith("unnamed"))
    renamed = ["market_cap" if n == "marketCap" else n for n in stripped]
    return renamed, drop_first


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet form of the raw file; ``row_id`` gives the file order and is dropped."""
    df = spark.read.parquet(path)
    names, _ = normalize_header(df.columns)
    df = df.toDF(*names)
    extra = [c for c in df.columns if c not in RAW_COLUMNS and c != "row_id"]
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS],
        *[F.col(c).cast("string").alias(c) for c in extra],
        F.col("row_id").cast("bigint").alias(INGEST_ORDER),
    )


def _csv_header(spark: SparkSession, path: str, sep: str) -> list[str]:
    first = (
        spark.read.option("header", "false").option("sep", sep).option("escape", '"')
        .csv(path).limit(1).collect()
    )
    if not first:
        return []
    return ["" if v is None else v for v in first[0]]


def read_price_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read raw CSV files with an explicit all-text schema and record file order.

    The header line is read once to build the schema.  File order is the
    (file path, split start, row within split) triple.  It is turned into a dense
    bigint by counting rows per split - one small aggregate over splits, not rows -
    and adding each split's running offset.
    """
    header = _csv_header(spark, path, sep)
    names, drop_first = normalize_header(header)
    schema = T.StructType([T.StructField(f"_col{i}", T.StringType()) for i in range(len(names))])
    raw = (
        spark.read.schema(schema).option("header", "true").option("sep", sep).option("escape", '"')
        .option("mode", "PERMISSIVE").csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_split"),
                F.monotonically_increasing_id().alias("_mid"))
    )
    keep = [(f"_col{i}", n) for i, n in enumerate(names) if not (i == 0 and drop_first)]
    splits = (
        raw.groupBy("_file", "_split")
        .agg(F.min("_mid").alias("_mid0"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_base", F.coalesce(
            F.sum("_rows").over(Window.orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_file", "_split", "_mid0", "_base")
    )
    with_order = raw.join(splits, ["_file", "_split"]).withColumn(
        INGEST_ORDER, (F.col("_base") + F.col("_mid") - F.col("_mid0")).cast("bigint"))
    cols = [F.col(src).alias(dst) for src, dst in keep]
    out = with_order.select(*cols, INGEST_ORDER)
    missing = [c for c in RAW_COLUMNS if c not in out.columns]
    for c in missing:
        out = out.withColumn(c, F.lit(None).cast("string"))
    extra = [c for c in out.columns if c not in RAW_COLUMNS and c != INGEST_ORDER]
    return out.select(*RAW_COLUMNS, *extra, INGEST_ORDER)


def load_raw_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read raw bars from a Parquet table or CSV file(s), chosen by the path's suffix."""
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz", ".txt")):
        return read_price_csv(spark, path)
    return read_price_table(spark, path)
