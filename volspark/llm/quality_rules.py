"""Quality rules: which documents are fit for training, learned from labelled ones.

Two fixed rules drop texts that are very short or repeat themselves.  Boosted trees over a
document's statistics judge the rest.  For statistics that only ever speak against a text, such as its
share of symbols, the trees are held to chances that never rise with them.  All trees lie in
flat arrays of nodes, so that a batch of documents walks through all of them at once.

Defined results: a null or empty text has no words and is dropped by the fixed rules.  Repeated rows
and null ids are judged like any others.  Rows with a null label teach nothing; without labels of both kinds,
only the fixed rules drop texts.  An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from volspark.llm.frames import packed, split_words, text_slices, unpacked
from volspark.llm.windows import ODD, inside, mixed, window_hashes

LEAST_WORDS = 10
MOST_REPEATED = 20  # words in a hundred that stand in repeated windows
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_stops"]
#: What the trees see, and whether chances may rise (1) or fall (-1) only; 0: either.
INPUTS = {"length": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
          "line_length": 0, "capitals": -1, "digits": 0, "stops": 0}
BYTES = {"n_symbols": b"#*$%&|<>", "n_capitals": bytes(range(65, 91)), "n_digits": b"0123456789", "n_stops": b".!?"}
SPACES = b" \t\n\x0b\x0c\r"


def _found_again(text_of: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each place, how often its key occurs in its text."""
    _, which, times = np.unique(mixed(keys + text_of.astype(np.uint64) * ODD), return_inverse=True, return_counts=True)
    return times[which]


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of texts without nulls."""
    n = len(texts)
    codes, _, starts = split_words(texts)
    words = np.diff(starts)
    hashes, at = window_hashes(mixed(codes.astype(np.uint64) + ODD), WINDOW), inside(starts, WINDOW)
    again = at[_found_again(np.searchsorted(starts, at, side="right") - 1, hashes[at]) > 1]
    change = np.bincount(again, minlength=len(codes) + 1) - np.bincount(again + WINDOW, minlength=len(codes) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])[starts]

    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    n_lines = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    line_text = np.repeat(np.arange(n), n_lines)[full]
    line_codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)[full]
    different = np.unique(line_text * (len(lines) + 1) + line_codes) // (len(lines) + 1)

    large = texts.cast(pa.large_string())
    offsets = np.frombuffer(large.buffers()[1], np.int64)[large.offset:large.offset + n + 1]
    data = np.frombuffer(large.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    some = np.flatnonzero(np.diff(offsets))

    def of_kind(kind: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        if len(some):
            out[some] = np.add.reduceat(kind[data], (offsets[:-1] - offsets[0])[some], dtype=np.int64)
        return out

    def among(chars: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(chars))

    word_byte = ~among(SPACES) & (np.arange(256) & 0xC0 != 0x80)  # bytes that begin a character
    return {"n_words": words, "word_chars": of_kind(word_byte), "n_lines": n_lines,
            "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(different, minlength=n),
            "n_repeat_words": np.diff(covered), **{name: of_kind(among(chars)) for name, chars in BYTES.items()}}


def inputs(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The trees' inputs, a row per document."""
    c = {name: values.astype(float) for name, values in counts.items()}
    words, chars, lines = (np.maximum(c[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, c["n_words"] / lines, c["n_capitals"] / chars, c["n_digits"] / chars, c["n_stops"] / words])


@dataclass
class Trees:
    """Boosted trees: a node sends inputs below its threshold left, others right; a leaf leads to itself."""

    start: float = 0.0
    depth: int = 0
    roots: list[int] = field(default_factory=list)
    nodes: np.ndarray = field(default_factory=lambda: np.zeros((0, 5)))  # input, threshold, left, right, value

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Chance of each row to be good."""
        which, threshold, left, right, value = self.nodes.T
        which, left, right = which.astype(np.int32), left.astype(np.int32), right.astype(np.int32)
        at = np.tile(np.array(self.roots, np.int32), (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, which[at]] < threshold[at], left[at], right[at])
        return 1 / (1 + np.exp(-self.start - value[at].sum(axis=1)))


class _Grower:
    """Grows trees on binned inputs, with each node's value between the bounds that its ancestors' splits set."""

    def __init__(self, x: np.ndarray, directions: list[int], bins: int, depth: int, least: int, penalty: float):
        cuts = np.linspace(0, 1, bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, cuts)) for column in x.T]
        self.binned = np.column_stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)])
        self.directions, self.depth, self.least, self.penalty = directions, depth, least, penalty
        self.nodes: list[list[float]] = []

    def _value(self, slope, curve, low: float, high: float):
        return np.clip(-slope / (curve + self.penalty), low, high)

    def _gain(self, slope, curve, value):
        return -slope * value - (curve + self.penalty) * value * value / 2

    def grow(self, rows, slope, curve, low=-np.inf, high=np.inf, level=0) -> int:
        """Add the node that holds ``rows``, and those below it; its place."""
        total, bend = slope[rows].sum(), curve[rows].sum()
        value = float(self._value(total, bend, low, high))
        place = len(self.nodes)
        self.nodes.append([0, np.inf, place, place, value])
        best = (self._gain(total, bend, value) + 1e-9, None)
        for j, edges in enumerate(self.edges if level < self.depth else []):
            binned = self.binned[rows, j]
            sums = [np.cumsum(np.bincount(binned, w, len(edges) + 1))[:-1] for w in (slope[rows], curve[rows], None)]
            left = self._value(sums[0], sums[1], low, high)
            right = self._value(total - sums[0], bend - sums[1], low, high)
            gains = self._gain(sums[0], sums[1], left) + self._gain(total - sums[0], bend - sums[1], right)
            allowed = (np.minimum(sums[2], len(rows) - sums[2]) >= self.least) & (self.directions[j] * (right - left) >= 0)
            if allowed.any() and (top := np.where(allowed, gains, -np.inf)).max() > best[0]:
                k = int(top.argmax())
                best = (top[k], (j, k, left[k], right[k]))
        if best[1]:
            j, k, left, right = best[1]
            goes_left, middle, way = self.binned[rows, j] <= k, (left + right) / 2, self.directions[j]
            below = (low, middle) if way > 0 else (middle, high) if way < 0 else (low, high)
            above = (middle, high) if way > 0 else (low, middle) if way < 0 else (low, high)
            self.nodes[place][:2] = j, self.edges[j][k]
            self.nodes[place][2] = self.grow(rows[goes_left], slope, curve, *below, level + 1)
            self.nodes[place][3] = self.grow(rows[~goes_left], slope, curve, *above, level + 1)
            self.nodes[place][4] = 0
        return place


def fit(x: np.ndarray, good: np.ndarray, directions: list[int], rounds: int = 80, depth: int = 3, rate: float = 0.2,
        bins: int = 128, least: int = 10, penalty: float = 1.0) -> Trees:
    """Trees boosted on the logistic loss; none if all rows have one label."""
    share = good.mean() if len(good) else 1.0
    if not 0 < share < 1:
        return Trees(start=20.0 if share else -20.0)
    trees = Trees(start=float(np.log(share / (1 - share))), depth=depth)
    grower, score = _Grower(x, directions, bins, depth, least, penalty), np.full(len(x), trees.start)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        first = grower.grow(np.arange(len(x)), chance - good, chance * (1 - chance))
        grown = np.array(grower.nodes[first:])
        grown[:, 4] *= rate
        grower.nodes[first:] = grown.tolist()
        trees.roots.append(first)
        at = np.zeros(len(x), int)
        for _ in range(depth):
            below = x[np.arange(len(x)), grown[at, 0].astype(int)] < grown[at, 1]
            at = np.where(below, grown[at, 2], grown[at, 3]).astype(int) - first
        score += grown[at, 4]
    trees.nodes = np.array(grower.nodes)
    return trees


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    parts = [count(part) for part in text_slices(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[name] for p in parts] or [[]]).astype(np.int64)) for name in COUNTS], COUNTS)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 50_000, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> Trees:
    """Trees fitted on about ``sample_docs`` labelled documents (1: good, 0: bad), drawn by a hash of their ids.

    The sample bounds what the driver holds.
    """
    parts = 1 << 30
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("good")).dropna()
    share = min(parts, parts * sample_docs // max(1, known.count()) + 1)

    def drawn(rows: DataFrame) -> DataFrame:
        return rows.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) < share)

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = drawn(texts).join(F.broadcast(drawn(known)), "id").select("id", "good", _counts("text").alias("c")).select("id", "good", "c.*")
    sample = rows.toPandas().sort_values(["id", *COUNTS, "good"])
    return fit(inputs({name: sample[name].to_numpy() for name in COUNTS}), sample.good.to_numpy(float), list(INPUTS.values()))


def judge_quality(docs: DataFrame, trees: Trees, least_chance: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with their ``COUNTS``, ``base_failed`` (by a fixed rule), ``quality_chance`` and ``kept``."""
    @F.arrow_udf(DoubleType())
    def chances(counts: pa.Array) -> pa.Array:
        x = inputs({name: counts.field(name).to_numpy(zero_copy_only=False) for name in COUNTS})
        return pa.array(np.concatenate([trees.chances(x[i:i + 4096]) for i in range(0, len(x), 4096)] or [[]]), pa.float64())

    c = F.col("counts")
    rows = packed(docs, id_col, text_col).withColumn("counts", _counts("text")).withColumn("chance", chances("counts"))
    failed = ((c.n_words < LEAST_WORDS) | (100 * c.n_repeat_words > MOST_REPEATED * c.n_words)).cast(BooleanType())
    return unpacked(rows, docs, id_col, text_col, **{name: c[name] for name in COUNTS}, base_failed=failed,
                    quality_chance=F.col("chance"), kept=~failed & (F.col("chance") >= least_chance))
