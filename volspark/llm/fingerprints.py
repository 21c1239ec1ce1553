"""Document fingerprints that tell which paragraphs differ between versions.

A text is cut into passages: its paragraphs, split at punctuation and after eight words, so
that an edited paragraph keeps its untouched passages.  Each distinct passage's 64-bit digest
goes into three cells of an invertible Bloom lookup sketch: a cell holds the count of
digests and their sum and checksum.  Subtracting the sketches of two versions leaves only the
digests that differ.  Cells with one digest give it away; taking it out of its other cells
frees more, until nothing is left.  If cells remain, the pair is done again with twice the cells.

The fingerprint of a text is its sketch at the smallest size, as text; equal texts have equal
ones.  Comparisons subtract and peel the fingerprints, and read the texts only of pairs that differ too
much for that.  Likeness is the share of common passages among all of either version.

Defined results: null texts and null fingerprints count as those of an empty text; two texts without
passages have likeness 1.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from volspark.llm.frames import text_slices

CELLS = 12
PLACES = 3
_PASSAGE = re.compile(rb"(?:[^\s.,;:!?]+[^\S\n]*){1,8}")
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("check", "<u8")])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hash of each number: the finalizer of murmur3."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def passage_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of each text's distinct passages, and the number of the text that each is of."""
    found, sizes = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        own = {xxhash.xxh64_intdigest(x.rstrip()) for x in _PASSAGE.findall(text or b"")}
        found += own
        sizes.append(len(own))
    return np.array(found, np.uint64), np.repeat(np.arange(len(sizes)), sizes)


class Sketches:
    """One sketch per pair of texts, all in the same arrays of cells."""

    def __init__(self, sizes: np.ndarray):
        self.sizes, self.start = sizes, np.cumsum(sizes) - sizes
        n = int(sizes.sum())
        self.count, self.sum, self.check = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        self.pair = np.repeat(np.arange(len(sizes)), sizes)

    def add(self, digests: np.ndarray, pairs: np.ndarray, signs: np.ndarray | int) -> None:
        """Put digests into their cells, or take them out where the sign is -1."""
        signs = np.broadcast_to(np.int64(signs), len(digests))
        signed = signs.astype(np.uint64)
        room = (self.sizes[pairs] // PLACES).astype(np.uint64)
        hashed = _mixed(digests)
        for k in range(PLACES):
            place = _mixed(digests + np.uint64(k + 1)) % room
            cell = self.start[pairs] + k * room.astype(np.int64) + place.astype(np.int64)
            np.add.at(self.count, cell, signs)
            np.add.at(self.sum, cell, digests * signed)
            np.add.at(self.check, cell, hashed * signed)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: these, their pairs and signs, and the pairs with a rest."""
        out = []
        while True:
            cells = np.flatnonzero(np.abs(self.count) == 1)
            signs = self.count[cells]
            digests = self.sum[cells] * signs.astype(np.uint64)
            pure = _mixed(digests) * signs.astype(np.uint64) == self.check[cells]
            digests, signs, pairs = digests[pure], signs[pure], self.pair[cells[pure]]
            if not len(digests):
                break
            _, once = np.unique(_mixed(digests) + _mixed(pairs.astype(np.uint64)), return_index=True)
            out.append((digests[once], pairs[once], signs[once]))
            self.add(digests[once], pairs[once], -signs[once])
        rest = np.unique(self.pair[(self.count != 0) | (self.sum != 0)])
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        return *(np.concatenate(x) for x in zip(empty, *out)), rest


def _cells(fingerprints: pa.Array) -> np.ndarray:
    """The cells of each fingerprint, in a row of its own."""
    empty = bytes(CELLS * _CELL.itemsize)
    stored = b"".join(b64decode(x) if x else empty for x in fingerprints.to_pylist())
    return np.frombuffer(stored, _CELL).reshape(-1, CELLS)


def subtracted(old: pa.Array, new: pa.Array) -> tuple[Sketches, np.ndarray]:
    """Sketches of what differs between two fingerprints each, and the passages of both."""
    before, after = _cells(old), _cells(new)
    left = Sketches(np.full(len(before), CELLS))
    left.count = (before["count"].astype(np.int64) - after["count"]).ravel()
    left.sum = (before["digests"] - after["digests"]).ravel()
    left.check = (before["check"] - after["check"]).ravel()
    return left, (before["count"].sum(axis=1) + after["count"].sum(axis=1)) // PLACES


def differing_digests(old: pa.Array, new: pa.Array, old_fingerprints: pa.Array,
                      new_fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests that one version of a pair has alone, with pair and sign (1: old, -1: new), and all passages of both."""
    sketches, passages = subtracted(old_fingerprints, new_fingerprints)
    todo, size, sides, found = np.arange(len(old)), CELLS, None, []
    while True:
        digests, ranks, signs, rest = sketches.peel()
        done = ~np.isin(ranks, rest)
        found.append((digests[done], todo[ranks[done]], signs[done]))
        if not len(rest):
            return *(np.concatenate(x) for x in zip(*found)), passages
        if sides is None:
            sides = [(*passage_digests(texts.take(pa.array(rest))), sign) for texts, sign in ((old, 1), (new, -1))]
        else:
            rank = np.full(len(todo), -1)
            rank[rest] = np.arange(len(rest))
            sides = [(digests[rank[pairs] >= 0], rank[pairs][rank[pairs] >= 0], sign) for digests, pairs, sign in sides]
        todo, size = todo[rest], 2 * size
        sketches = Sketches(np.full(len(todo), size))
        for digests, pairs, sign in sides:
            sketches.add(digests, pairs, sign)


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for part in text_slices(texts):
        sketches = Sketches(np.full(len(part), CELLS))
        sketches.add(*passage_digests(part), 1)
        cells = np.zeros(len(part) * CELLS, _CELL)
        cells["count"], cells["digests"], cells["check"] = sketches.count, sketches.sum, sketches.check
        out += [b64encode(x.tobytes()).decode() for x in cells.reshape(-1, CELLS)]
    return pa.array(out, pa.string())


def _pairs(old: pa.Array, new: pa.Array, *fingerprints: pa.Array):
    """Slices of all columns with about the same bytes of ``old``."""
    new, start = pc.fill_null(new, ""), 0
    for part in text_slices(old):
        yield part, *(x.slice(start, len(part)) for x in (new, *fingerprints))
        start += len(part)


@F.arrow_udf(DoubleType())
def _likeness(old: pa.Array, new: pa.Array, old_fingerprint: pa.Array, new_fingerprint: pa.Array) -> pa.Array:
    out = [np.zeros(0)]
    for parts in _pairs(old, new, old_fingerprint, new_fingerprint):
        _, pairs, _, passages = differing_digests(*parts)
        alone = np.bincount(pairs, minlength=len(passages))
        out.append(np.where(passages > 0, (passages - alone) / np.maximum(passages + alone, 1), 1.0))
    return pa.array(np.concatenate(out))


_CHANGES = StructType([StructField(name, ArrayType(LongType())) for name in ("removed", "added")])


@F.arrow_udf(_CHANGES)
def _changes(old: pa.Array, new: pa.Array, old_fingerprint: pa.Array, new_fingerprint: pa.Array) -> pa.Array:
    out = []
    for parts in _pairs(old, new, old_fingerprint, new_fingerprint):
        digests, pairs, signs, passages = differing_digests(*parts)
        digests = digests.view(np.int64)
        order = np.lexsort((digests, pairs))
        digests, pairs, signs = digests[order], pairs[order], signs[order]
        ends = np.searchsorted(pairs, np.arange(len(passages) + 1))
        for a, b in zip(ends, ends[1:]):
            out.append({"removed": digests[a:b][signs[a:b] == 1], "added": digests[a:b][signs[a:b] == -1]})
    return pa.array(out, pa.struct([(name, pa.list_(pa.int64())) for name in ("removed", "added")]))


def fingerprint(text: Column | str) -> Column:
    """The sketch of a text, as a string."""
    return _fingerprints(text)


def _compared(compare, old: Column | str, new: Column | str, fingerprints: tuple[Column | str, Column | str] | None) -> Column:
    return compare(old, new, *(fingerprints or (fingerprint(old), fingerprint(new))))


def likeness(old: Column | str, new: Column | str, fingerprints: tuple[Column | str, Column | str] | None = None) -> Column:
    """Share of the passages of either text that both have, from 0 to 1.

    ``fingerprints``: those of both texts, where they are stored already.
    """
    return _compared(_likeness, old, new, fingerprints)


def changed_passages(old: Column | str, new: Column | str,
                     fingerprints: tuple[Column | str, Column | str] | None = None) -> Column:
    """Digests of the passages that only ``old`` has (``removed``) and that only ``new`` has (``added``)."""
    return _compared(_changes, old, new, fingerprints)
