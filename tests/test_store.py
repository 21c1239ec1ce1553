"""The written feature store: order, replacement, and reuse only for unchanged prices."""

from pyspark.sql import functions as F

from tests.compare import assert_frames_match
from volspark import publishing
from volspark.operators.indicators import FEATURE_COLUMNS, TARGET
from volspark.plans import features, store
from volspark.session import run_folder

KEYS = ["crypto_name", "date"]


def test_files_are_sorted_and_do_not_overlap(spark, odd):
    written = store.build_feature_store(spark, odd)
    rows = written.select("date", "crypto_name", F.input_file_name().alias("file"),
                          F.col("_metadata.row_index").alias("row")).toPandas()
    files = [list(zip(x["date"], x["crypto_name"])) for _, x in rows.sort_values("row").groupby("file")]
    assert all(keys == sorted(keys) for keys in files)
    files.sort()
    assert all(a[-1] < b[0] for a, b in zip(files, files[1:]))


def test_store_follows_the_prices(spark, odd):
    folder = run_folder(spark, "store-test")
    prices = spark.read.parquet(f"{odd}/price_bars.parquet")
    middle = prices.approxQuantile("row_id", [0.5], 0.01)[0]
    prices.filter(F.col("row_id") <= middle).write.parquet(f"{folder}/price_bars.parquet")
    early = store.read_feature_store(spark, folder)
    assert store.read_feature_store(spark, folder).inputFiles() == early.inputFiles()
    prices.filter(F.col("row_id") > middle).write.mode("append").parquet(f"{folder}/price_bars.parquet")
    spark.catalog.refreshByPath(f"{folder}/price_bars.parquet")
    now = store.read_feature_store(spark, folder)
    assert_frames_match(now.toPandas(), features.labeled_features(spark, odd).toPandas(), KEYS,
                        [*FEATURE_COLUMNS, TARGET], rel=1e-9)
    again = store.build_feature_store(spark, folder)
    assert not set(again.inputFiles()) & set(now.inputFiles())
    assert set(store.read_feature_store(spark, folder).inputFiles()) == set(again.inputFiles())


def test_unpublished_results_are_not_found(spark):
    name = run_folder(spark, "name")
    assert publishing.published(spark, name, "1") is None
    publishing.publish(spark, name, "first", "1")
    publishing.publish(spark, name, "second", "2")
    assert publishing.published(spark, name, "2") == "second"
    assert publishing.published(spark, name, "1") is None


def test_content_key_sees_changed_files(spark):
    path = run_folder(spark, "content")
    spark.range(3).write.parquet(path)
    key = publishing.content_key(spark, path)
    assert publishing.content_key(spark, path) == key
    spark.range(1).write.mode("append").parquet(path)
    assert publishing.content_key(spark, path) != key
