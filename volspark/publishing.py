"""Results that later jobs find again: feature stores and fitted models.

Each run writes to a new folder and, once that is complete, publishes it under a name that
stays the same.  Readers take the latest folder published under the name, so a new result
replaces the earlier one at once, a run that stops midway is never seen, and running jobs
keep the files they read.  Nothing is deleted: superseded folders are their owner's to remove.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from volspark.session import checkpoint_root

SCHEMA = "content string, path string, published_at timestamp"


def _register(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/volspark/published/{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def content_key(spark: SparkSession, path: str) -> str:
    """Key of a table's content: the names, sizes and times of its files, of which none is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    hashed = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return "{}:{}".format(*files.agg(F.count(F.lit(1)), hashed).first())


def publish(spark: SparkSession, name: str, path: str, content: str) -> None:
    """Make ``path``, made from input with the key ``content``, the current result of ``name``."""
    entry = spark.range(1).select(
        F.lit(content).alias("content"), F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    entry.write.parquet(f"{_register(spark, name)}/{uuid.uuid4().hex}")


def published(spark: SparkSession, name: str, content: str) -> str | None:
    """Folder of the current result of ``name``, or None if there is none made from this content."""
    try:
        entries = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(_register(spark, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = entries.orderBy(F.desc("published_at"), F.desc("path")).first()
    return latest["path"] if latest and latest["content"] == content else None
