"""Seeded random search over expanding, time-ordered folds.

Each draw is scored on the folds of ``splits.fold_bounds``: fitted to positions before the fold, preprocessing
included, and judged on the fold, so no fold ever learns from later rows.  A trial is one draw on one fold and one
task of its own; all trials share one packed copy of the rows, of which the search takes ``SEARCH_ROWS`` at most,
drawn by a hash.  Finished trials go to a log, and a search that was stopped goes on from there.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volspark.models import boosting, estimators
from volspark.operators import splits

SEED = 42
SEARCH_ROWS = 50_000
TRIALS = "family string, settings string, fold int, score double"

# Search spaces: ("loguniform", lo, hi), ("int", lo, hi_exclusive), ("choice", values) or a fixed value.
REGRESSOR_SPACES = {
    estimators.HIST_GBT: {
        "draws": 25,
        "space": {
            "learning_rate": ("loguniform", 0.005, 0.2),
            "rounds": 800,
            "max_depth": ("choice", [3, 4, 5, 6, None]),
            "max_leaf_nodes": ("int", 31, 255),
            "min_samples_leaf": ("int", 20, 200),
            "l2_regularization": ("loguniform", 1e-4, 10),
            "max_bins": ("int", 128, 255),
        },
    },
    estimators.STOCHASTIC_GBT: {
        "draws": 35,
        "space": {
            "learning_rate": ("loguniform", 0.01, 0.2),
            "rounds": ("int", 200, 1200),
            "max_depth": ("int", 2, 6),
            "min_samples_leaf": ("int", 5, 100),
            "subsample": ("loguniform", 0.6, 1.0),
        },
    },
}
CLASSIFIER_SPACE = {
    "draws": 40,
    "space": {
        "learning_rate": ("loguniform", 0.01, 0.2),
        "rounds": 600,
        "max_depth": ("choice", [3, 4, 5, 6, None]),
        "max_leaf_nodes": ("int", 15, 127),
        "min_samples_leaf": ("int", 10, 200),
        "l2_regularization": ("loguniform", 1e-5, 10),
        "max_bins": ("int", 64, 255),
    },
}


def draw_params(space: dict, draws: int, seed: int = SEED) -> list[dict]:
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(draws):
        p = {}
        for name in sorted(space):
            spec = space[name]
            if isinstance(spec, tuple) and spec[0] == "loguniform":
                p[name] = float(math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2]))))
            elif isinstance(spec, tuple) and spec[0] == "int":
                p[name] = int(rng.integers(spec[1], spec[2]))
            elif isinstance(spec, tuple) and spec[0] == "choice":
                p[name] = spec[1][int(rng.integers(0, len(spec[1])))]
            else:
                p[name] = spec
        out.append(p)
    return out


def params_text(p: dict) -> dict[str, str]:
    return {k: ("None" if v is None else str(v)) for k, v in p.items()}


def _packed(rows: DataFrame) -> DataFrame:
    """All of the (few) rows in one, as an Arrow stream in the column ``rows``."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        table = pa.Table.from_pandas(part.sort_values("position").drop(columns="one"), preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        return pd.DataFrame({"one": [1], "rows": [sink.getvalue().to_pybytes()]})

    return rows.withColumn("one", F.lit(1)).groupBy("one").applyInPandas(pack, "one int, rows binary")


def score(family: str, settings: dict, rows: pd.DataFrame, numeric: list[str], bounds: tuple[int, int, int]) -> float:
    """Error (RMSE) of a regressor, or balanced accuracy of a classifier, that is fitted before a fold and judged on it."""
    train_end, start, end = bounds
    train, fold = rows[rows.position < train_end], rows[(rows.position >= start) & (rows.position < end)]
    deviations = train[numeric].std(ddof=0).fillna(0)
    scaling = {c: (m, deviations[c] or 1.0) for c, m in train[numeric].mean().fillna(0).items()}

    def matrices(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return estimators.standardized(lambda c: part[c].to_numpy(), scaling), part[estimators.CATEGORICAL].to_numpy(str)

    trees = boosting.fit(*matrices(train), estimators.target_of(family, train), settings, estimators.loss_of(family))
    outcome = estimators.Model(family, scaling, trees).outcome(boosting.predict(trees, *matrices(fold)))
    if family != estimators.CLASSIFIER:
        return float(np.sqrt(np.mean((outcome - fold[estimators.TARGET]) ** 2)))
    high = fold[estimators.CLASS_LABEL].to_numpy() == 1
    return float(np.mean([(outcome[own] > 0.5).mean() if kind else (outcome[own] <= 0.5).mean()
                          for kind, own in ((1, high), (0, ~high)) if own.any()]))


def _finished(log: DataFrame | None) -> dict[tuple, float]:
    return {} if log is None else {(r.family, r.settings, r.fold): r.score for r in log.collect()}


def read_log(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(TRIALS).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def random_search(train: DataFrame, numeric: list[str], families: dict, log: str, n_folds: int = splits.N_FOLDS) -> list[dict]:
    """Score every draw of every family on rows with a ``position``; one record per draw (family, draw, params, score).

    ``log`` is the folder of the trial log; trials that it holds are not run again.
    """
    spark, m = train.sparkSession, train.count()
    draws = [(family, i, {**estimators.REFERENCE_SETTINGS[family], **p}) for family, spec in families.items()
             for i, p in enumerate(draw_params(spec["space"], spec["draws"]))]
    label = estimators.CLASS_LABEL if estimators.CLASSIFIER in families else estimators.TARGET
    hashed = F.pmod(F.xxhash64(estimators.CATEGORICAL, "date"), F.lit(estimators.HASHES))
    share = min(estimators.HASHES, estimators.HASHES * SEARCH_ROWS // max(m, 1) + 1)
    packed = _packed(train.filter(hashed < share).select("position", estimators.CATEGORICAL, label, *numeric)).cache()
    finished = _finished(read_log(spark, log))

    def run(fold: tuple[int, int, int, int]) -> None:
        trials = [(family, json.dumps(p, sort_keys=True)) for family, _, p in draws]
        trials = [t for t in dict.fromkeys(trials) if (*t, fold[0]) not in finished]
        if not trials:
            return

        def run_trials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i, stream in zip(batch.id, batch.rows):
                    rows, (family, settings) = pa.ipc.open_stream(stream).read_pandas(), trials[i]
                    found = score(family, json.loads(settings), rows, numeric, fold[1:])
                    yield pd.DataFrame({"family": [family], "settings": [settings], "fold": [fold[0]], "score": [found]})

        own = spark.range(0, len(trials), 1, len(trials)).withColumn("one", F.lit(1)).join(F.broadcast(packed), "one")
        own.select("id", "rows").mapInPandas(run_trials, TRIALS).write.mode("append").parquet(f"{log}/{fold[0]}")

    folds = splits.fold_bounds(m, n_folds)
    with ThreadPoolExecutor(len(folds)) as pool:
        list(pool.map(run, reversed(folds)))
    packed.unpersist()
    finished = _finished(read_log(spark, log))
    return [{"family": family, "draw": i, "params": p,
             "score": float(np.mean([finished[family, json.dumps(p, sort_keys=True), f[0]] for f in folds]))} for family, i, p in draws]
