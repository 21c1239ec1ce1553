"""Language identification with averaged subword embeddings.

A text's letters are cut into character n-grams, hashed into a table of embeddings and
averaged; a linear softmax over the average gives the language.  Embeddings and softmax
are trained together by stochastic gradient descent on a bounded sample of labelled
documents.  Short spans of the sampled texts are among the examples, so that short texts
are judged well too.  A part of the sample is kept apart to calibrate: a temperature
makes the scores probabilities, and the rejection threshold is the score that all rightly
named texts reach, or all but a share of ``max_rejected``.

Defined results: a text that is null or has no letter is ``und`` with score 0 and is
rejected, as is every text if no document has a language to learn from.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from volspark.llm.frames import packed, unpacked

UNDETERMINED = "und"
BUCKETS = 1 << 16
NGRAMS = (1, 2, 3, 4)
BLOCK = 1 << 18
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def subwords(text: str) -> np.ndarray:
    """Hashed n-grams of the letters of ``text``, in lower case, with one space between words."""
    letters = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
    found, rolled = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        rolled = rolled[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in NGRAMS:
            found.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(16))
        rolled = rolled[:-1]
    return np.concatenate(found)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``weights``: each bucket's embedding times the softmax layer, a row per bucket."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        at = subwords(text)
        blocks = (at[i:i + BLOCK] for i in range(0, len(at), BLOCK))
        total = sum((np.ones(len(x), np.float32) @ self.weights[x]).astype(np.float64) for x in blocks)
        return total / len(at) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = softmax(self.logits(text) / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _spans(text: str, rng: np.random.Generator) -> list[str]:
    """The text, cut out at 200 words from a random place, and two shorter spans of it."""
    words = text.split()
    out = []
    for most in (200, 20, 5):
        start = int(rng.integers(max(1, len(words) - most + 1)))
        out.append(" ".join(words[start:start + most]))
    return [x for x in out if has_letter(x)]


def fit(texts: list[str], labels: list[str], dim: int = 16, epochs: int = 4, rate: float = 0.5,
        max_rejected: float = 0.0, seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every fifth text serves calibration instead."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    examples, checks = [], []
    for i, (text, label) in enumerate(zip(texts, labels)):
        for span in _spans(text, rng):
            (checks if i % 5 == 4 else examples).append((span, languages.index(label)))
    embeddings = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    counted = []
    for span, label in examples:
        at, counts = np.unique(subwords(span), return_counts=True)
        counted.append((at, (counts / counts.sum()).astype(np.float32), label))
    steps, step = epochs * len(counted), 0
    for _ in range(epochs):
        for k in rng.permutation(len(counted)):
            at, share, label = counted[k]
            hidden = share @ embeddings[at]
            slope = softmax(hidden @ layer + bias)
            slope[label] -= 1
            slope *= rate * (1 - step / steps)
            embeddings[at] -= np.outer(share, layer @ slope)
            layer -= np.outer(hidden, slope)
            bias -= slope
            step += 1
    model = LanguageModel(languages, embeddings @ layer, bias.astype(np.float64))
    if checks:
        _calibrate(model, checks, max_rejected)
    return model


def _calibrate(model: LanguageModel, checks: list[tuple[str, int]], max_rejected: float) -> None:
    logits = np.array([model.logits(text) for text, _ in checks])
    labels = np.array([label for _, label in checks])
    rows = np.arange(len(labels))
    model.temperature = float(min(
        np.geomspace(0.1, 10, 41),
        key=lambda t: -np.log(softmax(logits / t)[rows, labels] + 1e-12).mean()))
    chances = softmax(logits / model.temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == labels]
    if len(right):
        model.least_score = float(np.quantile(right, max_rejected, method="lower"))


def learn_languages(docs: DataFrame, sample_docs: int = 1000, max_chars: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "lang") -> LanguageModel:
    """Fit a model on about ``sample_docs`` documents of each language in ``label_col``.

    The sample is drawn by a hash of the id from texts of up to ``max_chars`` characters;
    it bounds what the driver holds.
    """
    labelled = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                           F.col(f"`{label_col}`").alias("label"))
    labelled = labelled.filter("label IS NOT NULL AND length(text) <= " + str(int(max_chars)))
    counts = {label: n for label, n in labelled.groupBy("label").count().collect()}
    parts = 1 << 30
    chosen = F.lit(False)
    for label, n in counts.items():
        share = min(parts, parts * sample_docs // n + 1)
        chosen |= (F.col("label") == label) & (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)) < share)
    rows = sorted(map(tuple, labelled.filter(chosen).select("label", "text").collect()))
    order = np.random.default_rng(1).permutation(len(rows))
    return fit([rows[i][1] for i in order], [rows[i][0] for i in order])


def _predictions(model: LanguageModel):
    result = StructType([StructField("language", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])

    @F.arrow_udf(result)
    def predictions(texts: pa.Array) -> pa.Array:
        found = pd.DataFrame([model.predict(text) for text in texts.to_pylist()],
                             columns=["language", "score"])
        rejected = (found.language == UNDETERMINED) | (found.score < model.least_score)
        return pa.StructArray.from_arrays(
            [pa.array(found.language, pa.string()), pa.array(found.score, pa.float64()),
             pa.array(rejected, pa.bool_())], ["language", "score", "rejected"])

    return predictions


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``, its ``language_score`` (0 to 1) and ``language_rejected``."""
    rows = packed(docs, id_col, text_col).withColumn("found", _predictions(model)("text"))
    return unpacked(rows, docs, id_col, text_col, language=F.col("found.language"),
                    language_score=F.col("found.score"), language_rejected=F.col("found.rejected"))
