"""Model jobs over the feature store: fits, searches and training runs.

Fit jobs always fit, save the model and publish it for the price table and settings that it was
fitted with.  Jobs that use a model take the published one if the price files are still the same,
and fit one otherwise.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volspark import tables
from volspark.models import estimators, explain, tuning
from volspark.models.preprocess import FEATURES, fit_preprocessor
from volspark.operators import evaluation, splits
from volspark.plans.store import model_inputs, read_feature_store
from volspark.publishing import content_key, publish, published
from volspark.session import checkpoint_root, materialize, run_folder

KEYS = ["crypto_name", "date"]
# Raised whenever fits give other models, so that models published before are fitted anew.
MODEL_FORMAT = 3
RANGE = (0.1, 0.5, 0.9)


def split_store(spark: SparkSession, folder: str, test_size: float = splits.DEFAULT_TEST_SIZE) -> DataFrame:
    """Store rows with ``split``: 'train' for the earliest, 'test' for the rest."""
    store = read_feature_store(spark, folder)
    return store.withColumn("split", F.when(splits.in_training(store, test_size), "train").otherwise("test"))


def ordered_store(spark: SparkSession, folder: str, test_size: float = splits.DEFAULT_TEST_SIZE) -> DataFrame:
    """As ``split_store``, with the ``position`` of each row that time-ordered folds need."""
    return splits.chronological_split(read_feature_store(spark, folder), test_size)


def numeric_inputs(df: DataFrame) -> list[str]:
    return [n for n, kind in model_inputs(df.schema) if kind == "numeric"]


def _model_name(folder: str, family: str) -> str:
    settings = json.dumps(estimators.REFERENCE_SETTINGS[family], sort_keys=True)
    return f"{family} {MODEL_FORMAT}:{settings}:{tables.table_path(folder, 'price_bars')}"


def fit_published(spark: SparkSession, folder: str, family: str, train: DataFrame) -> estimators.Model:
    """Fit a model of the family with its fixed settings, save it and put it into use for the folder's prices."""
    content, path = content_key(spark, tables.table_path(folder, "price_bars")), run_folder(spark, f"model-{family}")
    estimators.save(spark, estimators.fit(train, numeric_inputs(read_feature_store(spark, folder)), family), path)
    publish(spark, _model_name(folder, family), path, content)
    return estimators.load(spark, path)


def regressor(spark: SparkSession, folder: str, family: str = estimators.HIST_GBT) -> estimators.Model:
    """The published regressor of the folder's price table, fitted first if the table is new or changed."""
    path = published(spark, _model_name(folder, family), content_key(spark, tables.table_path(folder, "price_bars")))
    if path:
        return estimators.load(spark, path)
    return fit_published(spark, folder, family, split_store(spark, folder).filter("split = 'train'"))


def _regression_fit_report(spark: SparkSession, folder: str, family: str) -> DataFrame:
    split = split_store(spark, folder)
    train, test = (split.filter(F.col("split") == part) for part in ("train", "test"))
    model = fit_published(spark, folder, family, train)
    scores = evaluation.regression_scores(estimators.predict(model, test, [estimators.TARGET]), "prediction", estimators.TARGET)
    return scores.select(F.lit(train.count()).alias("train_rows"), F.col("pairs").alias("test_rows"), "rmse", "mae", "r2")


def hist_gbt_regressor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and publish the histogram-boosted regressor; its errors on the test rows."""
    return _regression_fit_report(spark, folder, estimators.HIST_GBT)


def subsampled_gbt_regressor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """As ``hist_gbt_regressor_fit``, with trees that see a sample of the rows each."""
    return _regression_fit_report(spark, folder, estimators.STOCHASTIC_GBT)


def labeled_split(spark: SparkSession, folder: str, q: float = splits.DEFAULT_QUANTILE,
                  test_size: float = splits.DEFAULT_TEST_SIZE) -> DataFrame:
    return splits.quantile_label(ordered_store(spark, folder, test_size), q)


def class_scores(model: estimators.Model, test: DataFrame) -> DataFrame:
    """One row: the confusion counts of the model's classes, and the scores that follow from them."""
    pred = estimators.predict(model, test, [estimators.CLASS_LABEL])
    return evaluation.classification_scores(
        evaluation.confusion_counts(pred, F.col(estimators.CLASS_LABEL), F.col("prediction")))


def gbt_classifier_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and publish the high-volatility classifier; its scores on the test rows."""
    labeled = labeled_split(spark, folder)
    model = fit_published(spark, folder, estimators.CLASSIFIER, labeled.filter("split = 'train'"))
    return class_scores(model, labeled.filter("split = 'test'")).select(
        F.col("n").alias("test_rows"), "accuracy", "balanced_accuracy", "precision", "recall", "f1", "tn", "fp", "fn", "tp")


def feature_preprocessor(spark: SparkSession, folder: str) -> DataFrame:
    """Design matrix of every store row, with preprocessing fitted on the training rows."""
    split = split_store(spark, folder)
    pre = fit_preprocessor(split.filter(F.col("split") == "train"), numeric_inputs(split))
    return pre.transform(split).select(*KEYS, "split", FEATURES)


def write_importances(importances: DataFrame, path: str) -> None:
    """feature,importance,std as one CSV with header in the new folder ``path``, highest importance first (one row per input)."""
    importances.orderBy(F.col("importance").desc()).coalesce(1).write.option("header", "true").csv(path)


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a regressor on the newest training rows, compare it with one in use, and put the better one into use.

    The model in use stands for an earlier run: it knows the first three fifths of the rows.  It is published first
    and the new one only once it is complete and better, so there is a complete model in use at any time.  Both are
    fitted side by side.
    """
    rows = ordered_store(spark, folder)
    n, test, numeric = rows.count(), rows.filter("split = 'test'"), numeric_inputs(read_feature_store(spark, folder))
    parts = {"champion": rows.filter(F.col("position") < 3 * n // 5), "challenger": rows.filter("split = 'train'")}
    name, content = f"regressor in use:{tables.table_path(folder, 'price_bars')}", content_key(spark, tables.table_path(folder, "price_bars"))
    report, best, pool = [], None, ThreadPoolExecutor(len(parts))
    fits = {which: pool.submit(estimators.fit, train, numeric, estimators.HIST_GBT) for which, train in parts.items()}
    pool.shutdown(wait=False)
    for which, train in parts.items():
        path, model = run_folder(spark, f"model-{which}"), fits[which].result()
        estimators.save(spark, model, path)
        scores = evaluation.regression_scores(estimators.predict(model, test, [estimators.TARGET]), "prediction", estimators.TARGET).first()
        report.append((which, train.count(), scores["pairs"], scores["rmse"]))
        if best is None or scores["rmse"] < best:
            best = scores["rmse"]
            publish(spark, name, path, content)
    promoted = min(report, key=lambda r: r[3])[0]
    return spark.createDataFrame([(*r, r[0] == promoted) for r in report],
                                 "model string, train_rows bigint, test_rows bigint, rmse double, promoted boolean")


def volatility_range_forecast(spark: SparkSession, folder: str, settings: dict | None = None) -> DataFrame:
    """For every store row the volatility that the coming week exceeds with 90, 50 and 10 percent probability.

    The three models are fitted side by side and saved.  Where their forecasts cross, a row's are put in order.
    """
    split = materialize(split_store(spark, folder))
    train, numeric, out_dir = split.filter("split = 'train'"), numeric_inputs(read_feature_store(spark, folder)), run_folder(spark, "range-forecast")

    def fitted(quantile: float) -> estimators.Model:
        own = {**(settings or estimators.REFERENCE_SETTINGS[estimators.QUANTILE]), "quantile": quantile}
        model = estimators.fit(train, numeric, estimators.QUANTILE, own)
        estimators.save(spark, model, f"{out_dir}/model-{quantile}")
        return model

    with ThreadPoolExecutor(len(RANGE)) as pool:
        models = list(pool.map(fitted, RANGE))
    ordered = F.array_sort(F.array(*(estimators.predicted(model) for model in models)))
    return split.select(*KEYS, "split", estimators.TARGET, ordered.alias("all")).select(
        *KEYS, "split", estimators.TARGET, *(F.col("all")[i].alias(name) for i, name in enumerate(("low", "middle", "high"))))


def _trial_log(spark: SparkSession, folder: str, label: str = "") -> str:
    """Folder of the trials that searches over the folder's present prices have finished."""
    table = tables.table_path(folder, "price_bars")
    key = hashlib.sha256(f"{MODEL_FORMAT}:{table}:{content_key(spark, table)}:{label}".encode()).hexdigest()[:32]
    return f"{checkpoint_root(spark)}/volspark/trials/{key}"


def _search(spark: SparkSession, folder: str, rows: DataFrame, families: dict, log: str, out_dir: str) -> tuple[list[dict], estimators.Model]:
    """The best draw of each family, the best of all marked; its model, refitted on all training rows and saved."""
    train, numeric = rows.filter("split = 'train'"), numeric_inputs(read_feature_store(spark, folder))
    records = tuning.random_search(train, numeric, families, log)
    sign = -1 if estimators.CLASSIFIER in families else 1
    board = [min((r for r in records if r["family"] == family), key=lambda r: (sign * r["score"], r["draw"])) for family in families]
    winner = min(board, key=lambda r: sign * r["score"])
    model = estimators.fit(train, numeric, winner["family"], winner["params"])
    estimators.save(spark, model, f"{out_dir}/model")
    return [{**r, "is_best": r is winner} for r in board], model


def _regressor_search(spark: SparkSession, folder: str, rows: DataFrame, families: dict | None,
                      out_dir: str) -> tuple[DataFrame, estimators.Model]:
    board, model = _search(spark, folder, rows, families or tuning.REGRESSOR_SPACES, _trial_log(spark, folder), out_dir)
    found = spark.createDataFrame(
        [(r["family"], r["score"], -r["score"], tuning.params_text(r["params"]), r["is_best"]) for r in board],
        "model string, cv_rmse double, cv_neg_rmse double, best_params map<string,string>, is_best boolean")
    found.coalesce(1).write.json(f"{out_dir}/leaderboard")
    return found, model


def random_search_regressor(spark: SparkSession, folder: str, families: dict | None = None) -> DataFrame:
    """Tune both families by time-ordered random search; refit the winner, save it and the leaderboard."""
    return _regressor_search(spark, folder, materialize(ordered_store(spark, folder)), families, run_folder(spark, "regressor-search"))[0]


def random_search_classifier(spark: SparkSession, folder: str, space: dict | None = None) -> DataFrame:
    """Tune the high-volatility classifier by time-ordered random search; refit the best draw and save it."""
    families = {estimators.CLASSIFIER: space or tuning.CLASSIFIER_SPACE}
    rows, log = materialize(labeled_split(spark, folder)), _trial_log(spark, folder, str(splits.DEFAULT_QUANTILE))
    (best,), _ = _search(spark, folder, rows, families, log, run_folder(spark, "classifier-search"))
    return spark.createDataFrame([(tuning.params_text(best["params"]), best["score"], families[estimators.CLASSIFIER]["draws"])],
                                 "best_params map<string,string>, cv_balanced_accuracy double, draws bigint")


def train_volatility_regressor(spark: SparkSession, folder: str, families: dict | None = None) -> DataFrame:
    """Split by time, tune both families, refit the winner, evaluate on hold-out; publish model, metrics and importances.

    All three lie in one folder that is published when it is complete, so a run that stops midway changes nothing.
    """
    rows, out_dir = materialize(ordered_store(spark, folder)), run_folder(spark, "regressor-training")
    board, model = _regressor_search(spark, folder, rows, families, out_dir)
    test = rows.filter("split = 'test'")
    scores = evaluation.regression_scores(estimators.predict(model, test, [estimators.TARGET]), "prediction", estimators.TARGET)
    entries = board.agg(F.collect_list(F.struct("model", "cv_neg_rmse", "cv_rmse", "best_params")).alias("leaderboard"))
    best = board.filter("is_best").select("cv_rmse", "cv_neg_rmse", F.col("model").alias("best_model"), "best_params")
    result = materialize(scores.select("rmse", "mae", "r2", F.lit(1).alias("one")).join(best.withColumn("one", F.lit(1)), "one").join(
        entries.withColumn("one", F.lit(1)), "one").drop("one"))
    result.coalesce(1).write.json(f"{out_dir}/metrics")
    write_importances(materialize(explain.permutation_importance(model, test)), f"{out_dir}/importances")
    source = tables.table_path(folder, "price_bars")
    publish(spark, f"trained regressor:{source}", out_dir, content_key(spark, source))
    return result


def train_high_vol_classifier(spark: SparkSession, folder: str, q: float = splits.DEFAULT_QUANTILE,
                              test_size: float = splits.DEFAULT_TEST_SIZE, space: dict | None = None) -> DataFrame:
    """Label by global quantile, split by time, tune, refit, evaluate against the majority baseline; publish model and metrics."""
    splits.validate_quantile(q)
    splits.validate_test_size(test_size)
    rows, out_dir = materialize(labeled_split(spark, folder, q, test_size)), run_folder(spark, "classifier-training")
    (best,), model = _search(spark, folder, rows, {estimators.CLASSIFIER: space or tuning.CLASSIFIER_SPACE},
                             _trial_log(spark, folder, str(q) if test_size == splits.DEFAULT_TEST_SIZE else f"{q}:{test_size}"), out_dir)
    test = rows.filter("split = 'test'")
    s, base = class_scores(model, test).first(), evaluation.majority_baseline(test, estimators.CLASS_LABEL).first()
    threshold = rows.select("label_threshold").first()[0]
    result = spark.createDataFrame(
        [(float(threshold), best["score"], tuning.params_text(best["params"]), s["accuracy"], s["balanced_accuracy"],
          s["precision"], s["recall"], s["f1"], [[s["tn"], s["fp"]], [s["fn"], s["tp"]]], base["n"],
          base["positive_rate"], base["baseline_accuracy"])],
        "label_threshold double, cv_balanced_accuracy double, best_params map<string,string>, accuracy double, "
        "balanced_accuracy double, precision double, recall double, f1 double, confusion_matrix array<array<bigint>>, "
        "support_n bigint, positive_rate double, baseline_accuracy_majority double")
    definition = F.lit(f"1 if {estimators.TARGET} is at or above the {q} quantile of all labels")
    result.withColumn("label_definition", definition).coalesce(1).write.json(f"{out_dir}/metrics")
    source = tables.table_path(folder, "price_bars")
    publish(spark, f"trained classifier:{source}", out_dir, content_key(spark, source))
    return result
