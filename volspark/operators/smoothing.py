"""Recursive smoothers (exponential moving averages, relative strength index), and means and deviations over rows nearby.

An EMA with ``adjust=False`` is a first-order recurrence, e[t] = (1-a) e[t-1] + a x[t],
that no built-in window frame expresses exactly.  It runs as one pass over Arrow
batches that hold many assets each, as most assets have few rows.  What waits for the
next batch is bounded: after deduplication an asset holds one row per calendar day.
All other columns pass through as they are.

Means and deviations over nearby rows are plain window expressions too, but Spark then goes through every row's whole
frame on its own.  Where all of them are wanted, the same pass takes one step of the frames for all rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volspark.operators.cleaning import in_time

try:
    from pyspark import cloudpickle

    _register = getattr(cloudpickle, "register_pickle_by_value", None)
except ImportError:
    _register = None

EMA_SPANS = (12, 26)
RSI_PERIOD = 14
LEAST_LOSS = 1e-9  # keeps the index defined where prices only rise
SMOOTHED = [*(f"ema_{span}" for span in EMA_SPANS), f"rsi_{RSI_PERIOD}"]
BLOCK = 64
NO_FRAMES: Mapping[str, tuple] = {}
MEAN, DEVIATION, FULL_DEVIATION = "mean", "deviation", "full deviation"  # the last is null unless all rows of the frame have a value


def follow(values: np.ndarray, weight: float) -> np.ndarray:
    """e[t] = (1 - weight) e[t-1] + weight values[t], from e[0] = values[0].

    Written out, e[t] is a sum of faded values.  One matrix of these weights serves every block of rows, and
    only the last e of a block goes on to the next.
    """
    age = np.subtract.outer(np.arange(BLOCK), np.arange(BLOCK))
    faded = np.where(age >= 0, weight * (1 - weight) ** np.maximum(age, 0), 0.0)
    kept = (1 - weight) ** np.arange(1, BLOCK + 1)
    followed, last = np.empty(len(values)), values[:1]
    for start in range(0, len(values), BLOCK):
        block = values[start:start + BLOCK]
        n = len(block)
        followed[start:start + n] = faded[:n, :n] @ block + kept[:n] * last
        last = followed[start + n - 1]
    return followed


def _smooth_asset(close: np.ndarray) -> np.ndarray:
    """The averages for ``EMA_SPANS`` and the RSI of one asset's closes in date order, one row each."""
    change, index = np.diff(close), np.full(len(close), np.nan)
    gain, loss = (follow(np.where(side > 0, side, 0 * side), 1 / RSI_PERIOD) for side in (change, -change))
    index[1:] = 100 - 100 / (1 + gain / (loss + LEAST_LOSS))
    index[:RSI_PERIOD] = np.nan  # until there are as many changes
    return np.array([*(follow(close, 2 / (span + 1)) for span in EMA_SPANS), index])


def over_frame(kind: str, values: np.ndarray, place: np.ndarray, left: np.ndarray, first: int, last: int) -> np.ndarray:
    """For each row the mean or sample deviation of the rows ``first`` to ``last`` after it, of the same asset; NaN counts as null.

    ``place`` is the number of rows that the asset has before a row, ``left`` the number after it.
    """
    count, mean, squares = (np.zeros(len(values)) for _ in range(3))
    for step in range(first, last + 1):
        value = np.roll(values, -step)
        there = (value == value) & ((place >= -step) if step < 0 else (left >= step))
        count += there
        if kind == MEAN:
            mean += np.where(there, value, 0.0)
            continue
        off = np.where(there, value - mean, 0.0)
        part = off / np.maximum(count, 1)
        mean += part
        squares += off * (off - part)
    least = {MEAN: 1, DEVIATION: 2, FULL_DEVIATION: last - first + 1}[kind]
    with np.errstate(divide="ignore", invalid="ignore"):
        found = mean / count if kind == MEAN else np.sqrt(squares / (count - 1))
    return np.where(count >= least, found, np.nan)


def _smoothed(rows: pa.Table, frames: Mapping[str, tuple]) -> Iterator[pa.RecordBatch]:
    """Whole assets, one after the other, with the smoothed columns and those of ``frames`` in place of ``_day``."""
    first = np.flatnonzero(rows["_day"].to_numpy() == 1)
    sizes = np.diff(np.append(first, len(rows)))
    place = np.arange(len(rows)) - np.repeat(first, sizes)
    left = np.repeat(sizes, sizes) - place - 1
    source = {name: rows[name].to_numpy().astype(float) for name in {"close", *(f[1] for f in frames.values())}}  # null becomes NaN
    found = dict(zip(SMOOTHED, np.concatenate([_smooth_asset(own) for own in np.split(source["close"], first[1:])], axis=1)))
    found |= {name: over_frame(kind, source[column], place, left, *ends) for name, (kind, column, *ends) in frames.items()}
    rows = rows.drop_columns("_day")
    for name, values in found.items():
        rows = rows.append_column(pa.field(name, pa.float64()), pa.array(values, from_pandas=True))
    yield from rows.combine_chunks().to_batches()


def _smooth_assets(batches: Iterator[pa.RecordBatch], frames: Mapping[str, tuple] = NO_FRAMES) -> Iterator[pa.RecordBatch]:
    """Takes rows by asset and date.  The last asset of a batch may go on in the next one, and waits for it."""
    waiting = []
    for batch in batches:
        first = np.flatnonzero(batch.column("_day").to_numpy() == 1)
        if len(first):
            waiting.append(batch.slice(0, first[-1]))
            if sum(map(len, waiting)):
                yield from _smoothed(pa.Table.from_batches(waiting), frames)
            waiting = []
            batch = batch.slice(first[-1])
        waiting.append(batch)
    if sum(map(len, waiting)):
        yield from _smoothed(pa.Table.from_batches(waiting), frames)


if _register is not None:
    import sys

    _register(sys.modules[__name__])


def add_ema_rsi(panel: DataFrame, key: str = "crypto_name", frames: Mapping[str, tuple] = NO_FRAMES) -> DataFrame:
    """Append ema_12, ema_26, macd and rsi_14, computed per asset in date order.

    ``frames`` names further columns: the kind (``MEAN`` and so on), the column that it is taken of, and the first and
    last row of the frame, counted from the row itself.
    """
    # The row number brings each asset's rows together in date order, and tells where an asset begins.
    numbered = panel.withColumn("_day", F.row_number().over(in_time(key)))
    out_schema = T.StructType([*panel.schema.fields, *(T.StructField(n, T.DoubleType()) for n in (*SMOOTHED, *frames))])
    return numbered.mapInArrow(lambda batches: _smooth_assets(batches, frames), out_schema).select(
        *panel.columns, "ema_12", "ema_26", (F.col("ema_12") - F.col("ema_26")).alias("macd"), "rsi_14", *frames)
