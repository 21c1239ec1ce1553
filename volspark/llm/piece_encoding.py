"""Sampled subword encoding over a SentencePiece vocabulary, and its exact decoding.

All ways to cut a text into pieces form a lattice.  A forward pass sums the weights of
all paths to each position; a backward pass then draws one path, each with a chance in
proportion to its weight (forward filtering, backward sampling).  Draws are hashes of a
row's key and the place in the text, so a row's segmentation is the same in every run and
under every partitioning, and another ``seed`` gives another one.

Pieces never join a word to the space after it, so each word with the spaces before it has
a lattice of its own, built once for all its places in a slice of texts.  Words over 24
characters are cut into parts of 24.  A piece's weight is its probability in unigram
models; merge ranks of BPE models count as ranks in a Zipf distribution.

Decoding gives back the text exactly: spaces are kept as they are, and characters that the
vocabulary lacks, the space mark itself among them, are encoded as their UTF-8 bytes.

Defined results: a null text has null pieces, and an empty text none; null ids are one more
key, and rows with equal ids and texts get equal pieces.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, StringType, StructField, StructType)

from volspark.llm.frames import packed, unpacked

SPACE_MARK = "▁"
SLICE_TEXTS = 500
SLICE_WORDS = 300_000
PIECES = pa.list_(pa.int32())
_WORD = re.compile(r" {0,8}[^ ]{1,24}| {1,32}")
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Vocabulary of a model: hashes of all pieces and their prefixes, with id (-1: none) and weight."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.decoded = [vocabulary.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in ids]
        self.byte_ids = np.full(256, -1, np.int32)
        plain = []
        for i in ids:
            if vocabulary.is_byte(i):
                byte = int(vocabulary.id_to_piece(i)[1:-1], 16)
                self.byte_ids[byte], self.decoded[i] = i, bytes([byte])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                plain.append(i)
        if self.byte_ids.min() < 0:
            raise ValueError("lossless encoding needs a vocabulary with byte pieces")
        scores = np.array([vocabulary.get_score(i) for i in plain])
        ranked = (scores == np.round(scores)).all()  # merge ranks, not logarithms of chances
        weights = 1 / (2.7 - scores) if ranked else np.exp(scores)
        self.byte_weight = float(weights.min(initial=1e-6)) / 10
        found: dict[int, tuple[int, float]] = {}
        for i, weight in zip(plain, weights):
            piece = self.decoded[i].decode()
            if " " in piece.lstrip(" "):
                continue
            hashed = 0
            for char in piece:
                hashed = _rolled(hashed, ord(char))
                found.setdefault(hashed, (-1, 0.0))
            found[hashed] = (i, weight)
        hashes = np.array(list(found), np.uint64) * _STEP  # spreads them evenly
        order = np.argsort(hashes)
        ids, weights = zip(*found.values())
        self.ids, self.weights = np.array(ids, np.int32)[order], np.array(weights)[order]
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.bucket = np.searchsorted(self.hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of hashes, and which hashes are known."""
        hashed = np.maximum(hashed * _STEP, np.uint64(1))
        slot = _advanced(self.hashes, self.bucket[hashed >> np.uint64(46)], hashed - np.uint64(1))
        return slot, self.hashes[slot] == hashed


def _advanced(ascending: np.ndarray, slot: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """Each slot moved on to the first number above ``beyond``, which is never far."""
    short = np.flatnonzero(ascending[slot] <= beyond)
    while len(short):
        slot[short] += 1
        short = short[ascending[slot[short]] <= beyond[short]]
    return slot


def _rolled(hashed, code):
    """Hash of a string longer by one character; of Python or numpy numbers."""
    if isinstance(hashed, int):
        return (hashed * int(_STEP) + code + 1) % (1 << 64)
    return hashed * _STEP + code + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hash of each number: the finalizer of splitmix64."""
    x = x * _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


class Lattices:
    """Lattices of distinct words after the forward pass.

    Words are ordered from long to short, and nodes by position: the node after character
    ``p`` of word ``w`` is ``w`` above the first node of ``p``.  The edges into node ``n`` stand together, with
    ``n`` plus their summed chances in ``reach``, from ``edge[n]`` on; a draw takes the first
    that reaches above ``n + draw``.  ``source`` is the node that an edge comes from, -1 at a
    word's start, and ``piece`` its piece, or -1 less the code of a character without one.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        codes = np.frombuffer("".join([words[i] for i in order]).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        at = np.arange(len(codes), dtype=np.int32) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        sizes = np.bincount(at)  # words that have a position
        first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        node = first[at] + word  # after each character
        before = np.where(at > 0, np.roll(node, 1), -1)
        room = lengths[word] - at

        edges = []
        start, hashed = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64)
        for extra in range(int(lengths[0])):
            inside = room[start] > extra
            start = start[inside]
            hashed = _rolled(hashed[inside], codes[start + extra])
            slot, known = pieces.find(hashed)
            start, hashed, slot = start[known], hashed[known], slot[known]
            hit = pieces.ids[slot] >= 0
            whole, slot = start[hit], slot[hit]
            edges.append((node[whole + extra], before[whole], pieces.ids[slot], pieces.weights[slot]))
            if extra == 0:
                lack = np.ones(len(codes), bool)
                lack[whole] = False
                edges.append((node[lack], before[lack], -1 - codes[lack].astype(np.int32),
                              np.full(int(lack.sum()), pieces.byte_weight)))
            if not len(start):
                break

        n_nodes = len(codes)
        after = np.cumsum(sum(np.bincount(end, minlength=n_nodes) for end, *_ in edges))
        self.edge = np.concatenate([[0], after[:-1]])
        free, n_edges = self.edge.copy(), int(after[-1])
        self.source, self.piece = np.empty(n_edges, np.int32), np.empty(n_edges, np.int32)
        weight, target = np.empty(n_edges), np.repeat(np.arange(n_nodes), after - self.edge)
        for end, source, piece, own in edges:  # no two of equal length end at one node
            place = free[end]
            self.source[place], self.piece[place], weight[place] = source, piece, own
            free[end] = place + 1

        total = np.ones(n_nodes + 1)  # the last stands for the start of words
        for low_node, high_node in zip(first, first[1:]):
            low, high = self.edge[low_node], after[high_node - 1]
            weight[low:high] *= total[self.source[low:high]]
            total[low_node:high_node] = np.add.reduceat(
                weight[low:high], self.edge[low_node:high_node] - low)
        self.reach = np.clip(np.cumsum(weight / total[target]), target, target + 1)
        self.reach[after - 1] = np.arange(1, n_nodes + 1)
        self.last = np.empty(len(words), np.int64)
        self.last[order] = first[lengths - 1] + np.arange(len(words))

    def sample(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path through each word; ``keys`` seed the draws. Returns all pieces in order, and counts."""
        counts, steps = np.zeros(len(words), np.int64), []
        active, at = np.arange(len(words)), self.last[words]
        while len(active):
            draws = (_mixed(keys + np.uint64(len(steps) + 1)) >> np.uint64(11)) * 2.0**-53
            edge = _advanced(self.reach, self.edge[at], at + np.minimum(draws, 1 - 1e-7))
            steps.append((active, self.piece[edge]))
            counts[active] += 1
            at = self.source[edge]
            more = at >= 0
            active, at, keys = active[more], at[more], keys[more]
        ends, out = np.cumsum(counts), np.empty(int(counts.sum()), np.int32)
        for back, (which, drawn) in enumerate(steps):
            out[ends[which] - 1 - back] = drawn
        return out, counts


def _with_bytes(pieces: Pieces, drawn: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters without a piece as their bytes' pieces; ``ends`` moved accordingly."""
    lack = drawn < 0
    if not lack.any():
        return drawn, ends
    chars = [chr(-1 - code).encode() for code in drawn[lack].tolist()]
    sizes = np.ones(len(drawn), np.int64)
    sizes[lack] = [len(char) for char in chars]
    out = np.repeat(drawn, sizes)
    out[np.repeat(lack, sizes)] = pieces.byte_ids[np.frombuffer(b"".join(chars), np.uint8)]
    return out, np.concatenate([[0], np.cumsum(sizes)])[ends]


def sampled_pieces(model: bytes, texts: list[str | None], keys: list[int]) -> list[np.ndarray | None]:
    """One drawn segmentation of each text, as piece ids."""
    vocabulary = _pieces(model)
    seeds = _mixed(np.array([key % (1 << 64) for key in keys], np.uint64))
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    index: dict[str, int] = {}
    words: list[int] = []
    spans: list[tuple[int, int, int]] = []  # text, number of its first word here, words

    def draw() -> None:
        if words:
            keyed = [seeds[i] + np.arange(first, first + n, dtype=np.uint64) for i, first, n in spans]
            drawn, counts = Lattices(vocabulary, list(index)).sample(
                np.array(words), _mixed(np.concatenate(keyed)))
            ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *(n for *_, n in spans)])]
            drawn, ends = _with_bytes(vocabulary, drawn, ends)
            for (i, _, _), start, end in zip(spans, ends, ends[1:]):
                parts[i].append(drawn[start:end])
        index.clear()
        words.clear()
        spans.clear()

    for i, text in enumerate(texts):
        found = _WORD.findall(f" {text}") if text else []
        for first in range(0, len(found), SLICE_WORDS):
            block = found[first:first + SLICE_WORDS]
            words += [index.setdefault(word, len(index)) for word in block]
            spans.append((i, first, len(block)))
            if len(words) >= SLICE_WORDS:
                draw()
    draw()
    return [None if text is None else np.concatenate([np.zeros(0, np.int32), *found])
            for text, found in zip(texts, parts)]


def decoded(model: bytes, pieces: np.ndarray) -> str:
    """The text that piece ids stand for."""
    parts = _pieces(model).decoded
    return b"".join([parts[i] for i in pieces.tolist()])[1:].decode()


def _encoded(model: bytes):
    @F.arrow_udf(StructType([StructField("pieces", ArrayType(IntegerType())),
                             StructField("lossless", BooleanType())]))
    def encoded(texts: pa.Array, keys: pa.Array) -> pa.Array:
        lists, lossless = [pa.array([], PIECES)], []
        for i in range(0, len(texts), SLICE_TEXTS):
            part = texts.slice(i, SLICE_TEXTS).to_pylist()
            found = sampled_pieces(model, part, keys.slice(i, SLICE_TEXTS).to_pylist())
            lists.append(pa.array(found, PIECES))
            lossless += [ids is None or decoded(model, ids) == text for ids, text in zip(found, part)]
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(lists), pa.array(lossless, pa.bool_())], ["pieces", "lossless"])

    return encoded


def encode(docs: DataFrame, model: bytes, seed: int = 0, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of one sampled segmentation of each text, and ``lossless``.

    ``model`` is the content of a SentencePiece model file with byte pieces.  ``lossless``
    tells that the pieces were decoded again and gave the very text.
    """
    rows = packed(docs, id_col, text_col)
    rows = rows.withColumn("found", _encoded(model)("text", F.xxhash64(F.lit(seed), "id")))
    return unpacked(rows, docs, id_col, text_col,
                    pieces=F.col("found.pieces"), lossless=F.col("found.lossless"))


def decode(pieces: Column | str, model: bytes) -> Column:
    """The texts that lists of piece ids stand for; null for null."""

    @F.arrow_udf(StringType())
    def texts(lists: pa.Array) -> pa.Array:
        return pa.array([decoded(model, ids.values.to_numpy()) if ids.is_valid else None
                         for ids in lists], pa.string())

    return texts(pieces)
