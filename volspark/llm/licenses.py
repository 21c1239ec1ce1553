"""Licence texts and notices in documents, found by digest.

Known licence texts and the texts to scan are brought into one canonical form: lower
case, equivalent spellings made one, copyright lines left out, and only letters and
digits kept.  Digests of whole canonical texts are then joined with the known ones, so
a match means the same licence, word for word, in whatever layout.  Known are full licence
texts, with and without their title or appendix, the usual notices, and one-sentence
statements of a licence by its name; the usual openings of such statements count as equal.

Whole texts are the document itself and the blocks that it has: each line, and each
paragraph of several lines, so a notice inside a document is found as well.  Longer known
texts are also found anywhere in a document, across lines or in the midst of one: where
their first words occur, as much text as they have is looked up.

Defined results: texts that are null, empty or nothing but copyright lines have no
licence; a known text that occurs twice in a document is reported once, at its first line;
one that is the whole document only as such; and of known texts that overlap, the search
inside documents reports the first, or the longer where they begin together.  Rows with
equal ids and texts, null ids included, get equal results.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from volspark.llm.frames import packed, unpacked
from volspark.llm.license_names import license_names

LICENSE_TEXTS = Path(__file__).parent / "license_texts"

#: Words that count as equal when licences are compared: the first as the second.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed",
    "sublicence": "sublicense", "organisation": "organization",
    "organisations": "organizations", "authorisation": "authorization",
    "authorised": "authorized", "acknowledgement": "acknowledgment", "judgement": "judgment",
    "centre": "center", "favour": "favor", "whilst": "while", "https": "http",
    "owner": "holder", "owners": "holder", "holders": "holder",
    "noninfringement": "non infringement",
}
_SPELLING = re.compile(r"\b(?:" + "|".join(SPELLINGS) + r")\b")
_COPYRIGHT_LINE = re.compile(
    r"[\W_]*(?:(?:copyright|copr)\b.*(?:\(c\)|©|\d{4}|year|yyyy)|\(c\)|©|all rights reserved\W*$)")
_NOT_WORD = re.compile(r"[\W_]+")
_OPENING = re.compile(
    r"(?:(?:this|the|these|all) (?:source |entire )?(?:work|software|project|program|package|library|module|file|code"
    r"|document|documentation|repository|dataset|data|database|text|article|content|material|image|font|tool"
    r"|application|app|plugin|site|website)s? (?:is|are) )?(?:free software )?(?:made )?"
    r"(?:licensed|released|distributed|available|published|provided|covered)(?: to you)? (?:under|by) "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Known texts of this many words are searched for inside documents, by their first words.
SEARCHED_WORDS, OPENING_WORDS = 20, 8
MOST_KNOWN = 100_000


def plain_words(line: str) -> str:
    """The words of a line in lower case and one spelling, with single spaces."""
    words = _NOT_WORD.sub(" ", unicodedata.normalize("NFKC", line.lower())).strip()
    return _SPELLING.sub(lambda found: SPELLINGS[found[0]], words)


def canonical(lines: list[str]) -> list[str]:
    """The words of each line that count when licences are compared: none of a copyright line."""
    return ["" if _COPYRIGHT_LINE.match(line.lower()) else plain_words(line) for line in lines]


def digest_of(words: str) -> bytes:
    """Digest of a canonical text; the usual openings of statements by name are one."""
    if opening := _OPENING.match(words):
        words = "licensed under " + words[opening.end():]
    return xxhash.xxh3_128_digest(words)


class Inside:
    """Search for known texts anywhere in a document, given their canonical forms' openings, lengths and digests."""

    def __init__(self, known: list[tuple[str, int, bytes]]):
        from ahocorasick import Automaton

        self.openings, forms = Automaton(), {}
        for opening, length, digest in known:
            forms.setdefault(f" {opening} ", set()).add((length, digest))
        for opening, own in forms.items():
            self.openings.add_word(opening, (len(opening), sorted(own, reverse=True)))
        self.openings.make_automaton()

    def find(self, lines: list[str]) -> list[tuple[bytes, int]]:
        """Digest and first line of the known texts in canonical lines, from left to right without overlaps."""
        numbers = [i for i, line in enumerate(lines) if line]
        text = f" {' '.join(lines[i] for i in numbers)} "
        found, done, starts = [], 0, None
        for last, (width, forms) in self.openings.iter(text):
            start = last - width + 2
            if start < done:
                continue
            for length, digest in forms:
                end = start + length
                if text[end:end + 1] == " " and digest_of(text[start:end]) == digest:
                    starts = starts or list(accumulate((len(lines[i]) + 1 for i in numbers), initial=1))
                    found.append((digest, numbers[bisect_right(starts, start) - 1]))
                    done = end
                    break
        return found


def digests(text: str, inside: Inside | None = None) -> dict[bytes, int]:
    """Digest of each block and of the known texts ``inside`` with their first lines, and of the whole text with line -1."""
    lines = text.split("\n")
    words = canonical(lines)
    found: dict[bytes, int] = {}

    def note(first: int, block: list[str]) -> None:
        if block := [x for x in block if x]:
            found.setdefault(digest_of(" ".join(block)), first)

    note(-1, words)
    start = 0
    for i, line in enumerate([*lines, ""]):
        if line.strip():
            note(i, words[i:i + 1])
        else:
            if i - start > 1:
                note(start, words[start:i])
            start = i + 1
    if inside:
        known = inside.find(words)
        plain = [x or plain_words(line) for x, line in zip(words, lines)]
        if plain != words:  # a text may begin in the line of its copyright notice
            known += [(digest, i) for digest, i in inside.find(plain) if not words[i]]
        for digest, i in known:
            found[digest] = min(i, found.get(digest, i))
    return found


def _digests(text: str, known: list[tuple[str, int, bytes]] = ()) -> Column:
    @F.arrow_udf(ArrayType(StructType([StructField("digest", BinaryType()), StructField("line", IntegerType())])))
    def found(texts: pa.Array) -> pa.Array:
        inside = Inside(known) if known else None
        out = [[{"digest": key, "line": line} for key, line in digests(text or "", inside).items()]
               for text in texts.to_pylist()]
        return pa.array(out, pa.list_(pa.struct([("digest", pa.binary()), ("line", pa.int32())])))

    return found(text)


@F.arrow_udf(StructType([
    StructField("opening", StringType()), StructField("length", IntegerType()), StructField("digest", BinaryType())]))
def _searched(texts: pa.Array) -> pa.Array:
    """What the search inside documents needs of known texts; null for short ones."""
    out = []
    for text in texts.to_pylist():
        words = " ".join(x for x in canonical((text or "").split("\n")) if x)
        first = words.split(" ", SEARCHED_WORDS)
        out.append({"opening": " ".join(first[:OPENING_WORDS]), "length": len(words), "digest": digest_of(words)}
                   if len(first) >= SEARCHED_WORDS else None)
    return pa.array(out, pa.struct([("opening", pa.string()), ("length", pa.int32()), ("digest", pa.binary())]))


def known_texts() -> list[tuple[str, str]]:
    """Licence and text of all that is known: full texts, notices, and statements by name."""
    names, known = license_names(), []
    for path in sorted(LICENSE_TEXTS.glob("*.txt")):
        text = path.read_text()
        terms, end, appendix = text.partition(_END_OF_TERMS)
        forms = [text, terms, terms + end] if appendix else [text]
        titles = ["", *(title for name in names.get(path.stem, ()) for title in (name, f"The {name}"))]
        known += [(path.stem, f"{title}\n{form}") for form in forms
                  for title in (titles if len(text) < 2000 else titles[:1])]
    for license_id, own in names.items():
        known.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        known += [(license_id, f"Licensed under {name}") for name in sorted(own)]
    return known


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts that the library knows: ``license_id`` and ``text``."""
    return spark.createDataFrame(known_texts(), "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``license`` (of the whole text, or null) and ``notices``.

    ``notices`` lists line and licence of each block that is a known text, by line.
    ``known`` has ``license_id`` and ``text``; of equal texts the smallest id counts.
    It has at most ``MOST_KNOWN`` rows, as every task gets their digests.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    if known.count() > MOST_KNOWN:
        raise ValueError(f"there are more than {MOST_KNOWN} known texts")
    searched = [tuple(r.found) for r in known.select(_searched("text").alias("found")).filter("found is not null").collect()]
    names = (
        known.select("license_id", F.explode(_digests("text")).alias("found"))
        .filter("found.line = -1").groupBy("found.digest").agg(F.min("license_id").alias("license"))
    )
    rows = packed(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    matches = (
        rows.select("id", "version", F.explode(_digests("text", searched)).alias("found"))
        .select("id", "version", "found.*").join(F.broadcast(names), "digest")  # MOST_KNOWN digests at most
        .groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version"))
        .agg(F.array_sort(F.collect_set(F.struct("line", "license"))).alias("found"))
    )
    rows = rows.join(matches, F.col("id").eqNullSafe(F.col("of_id"))
                     & (F.col("version") == F.col("of_version")), "left")
    found = F.coalesce("found", F.array().cast("array<struct<line:int,license:string>>"))
    return unpacked(
        rows, docs, id_col, text_col,
        license=F.get(F.filter(found, lambda x: x.line == -1), F.lit(0)).getField("license"),
        notices=F.filter(found, lambda x: x.line >= 0))
