"""Profiling jobs over a data folder's raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volspark import tables
from volspark.operators import cleaning, profile
from volspark.session import run_folder, materialize


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.typed_raw_bars(tables.raw_bars(spark, folder))


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    """Every log return, saved: histogram and density read them for their range and again for the result."""
    return materialize(profile.log_returns_by_name(_typed(spark, folder)))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_summary(_typed(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(_typed(spark, folder))


def mean_volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mean_volatility_ranking(_typed(spark, folder))


def latest_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    return profile.latest_market_cap(_typed(spark, folder))


def top_cap_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_cap_price_trends(_typed(spark, folder))


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.return_histogram(spark, _returns(spark, folder))


def return_density(spark: SparkSession, folder: str) -> DataFrame:
    return profile.return_density(spark, _returns(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(_typed(spark, folder))


def volume_cap_sample(spark: SparkSession, folder: str) -> DataFrame:
    return profile.volume_cap_sample(_typed(spark, folder))


def write_profile(spark: SparkSession, typed: DataFrame, out_dir: str) -> DataFrame:
    """Write the report and the figure tables under ``out_dir``; return the report rows.

    The typed raw rows are checkpointed once, since seven tables read them.
    """
    typed = materialize(typed)
    report = profile.report_rows(profile.dataset_summary(typed), profile.missing_profile(typed),
                                 profile.mean_volatility_ranking(typed))
    returns = materialize(profile.log_returns_by_name(typed))
    outputs = {
        "report": report,
        "top_cap_price_trends": profile.top_cap_price_trends(typed),
        "return_histogram": profile.return_histogram(spark, returns),
        "return_density": profile.return_density(spark, returns),
        "volume_cap_sample": profile.volume_cap_sample(typed),
        "correlation_matrix": profile.correlation_matrix(typed),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/report").select("section", "rank", "item", "value")


def profile_raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    return write_profile(spark, _typed(spark, folder), run_folder(spark, "profile"))
