"""The Parquet feature store: one row per labeled (asset, date), partitioned by year.

Every store has a folder of its own (``volspark.publishing`` tells which is current).  Each
file holds a range of dates and assets, so filters on either skip files.  Reading restores the store's own column order and types:
the ``year`` partition column returns in its place as bigint, not last as int.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volspark.operators.indicators import INTEGER_FEATURES, STORE_COLUMNS
from volspark.session import materialize

PARTITION_COLUMN = "year"


def store_schema() -> T.StructType:
    fields = []
    for c in STORE_COLUMNS:
        if c == "crypto_name":
            t = T.StringType()
        elif c == "date":
            t = T.DateType()
        elif c == "timestamp":
            t = T.TimestampType()
        elif c in INTEGER_FEATURES:
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def write_feature_store(features: DataFrame, path: str) -> None:
    """Write ``features`` to the new folder ``path``: sorted by date and asset, partitioned by year.

    The rows are saved before they are sorted, as Spark reads them twice to find even ranges.
    """
    order = [PARTITION_COLUMN, "date", "crypto_name"]
    rows = materialize(features.select(*STORE_COLUMNS))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(PARTITION_COLUMN).parquet(path)


def read_feature_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with its 52 columns in order; filters on year prune partitions."""
    df = spark.read.schema(store_schema()).parquet(path)
    return df.select(*[F.col(c) for c in STORE_COLUMNS])
