"""Session helpers: building a session for command-line use and locating shared work folders.

Jobs that persist intermediate tables (feature store, models, checkpoints of
streams) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  The folder is read from the session; a run-specific
sub-folder keeps reruns and concurrent jobs apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "volspark", master: str | None = None) -> SparkSession:
    """Session with adaptive execution on, UTC time and Arrow transfer for the grouped-map pass."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; an error if the session names none."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for intermediate tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/volspark/{purpose}-{uuid.uuid4().hex}"


def ensure_spark_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured root if it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Later stages then read the saved rows, so a lost executor does not force a
    recomputation from the raw files, and values that depend on evaluation
    order (monotonic ids, partition ids) stay fixed.
    """
    ensure_spark_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
