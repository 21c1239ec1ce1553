"""Benchmark questions in documents, also where numbers, names or units were changed.

Texts are brought into templates: a word with digits, a unit of measure and a capitalised
word inside a sentence become typed placeholders, every other word counts in lower case
without punctuation.  A second template keeps names as words, so that questions are also found
in texts whose capitals tell nothing, such as headlines or texts all in upper or lower case.
In a third, capitalised words that open a sentence are names too, unless they are common words.
Windows of template words are hash-joined with the benchmark's.  A
question is found where as many of its windows match as a run of ``min_run`` words has (or
all of a shorter question's), and where its slots are filled consistently: throughout an
occurrence, each value of the question has one value, which several may share.  Windows at the same distance from
their places in the question are one occurrence, so a text may ask a question many times, each
time with other values.

A bitmap of fixed size, set from all the benchmark's windows, goes to every task and drops
nearly all other windows before the join; the benchmark itself may have any size.

Windows with more placeholders than words, and whole questions of fewer than ``window`` words,
are found by the words' own values, so at least where they are copied verbatim.

Defined results: a question of fewer than ``SENTENCE`` words is found only where it is a sentence
of its own, as its words are common in other sentences.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from volspark.llm.frames import packed, saved, split_words, text_slices, unpacked
from volspark.llm.windows import inside, window_hashes

UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram "
    "kilograms lb lbs pound pounds oz ounce ounces ton tons ml l liter liters litre litres gallon "
    "gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars cent cents euro euros degree degrees mph kmh watt watts volt volts"
).split()
#: Words that often open a sentence and are no names.
COMMON = (
    "a an the this that these those there here it its he she they we you i his her their our my your "
    "what which who whom whose when where why how if is are was were do does did can could will would "
    "should may might must has have had and or but so yet nor as at by for from in into of off on onto "
    "out over to under up with without after before during until since while because although though "
    "however then than thus therefore next now later today yesterday tomorrow first second third last "
    "finally also all any both each either every few many more most much neither no none not one two "
    "three four five six seven eight nine ten some several such only other another assume calculate "
    "choose compute consider count determine evaluate explain express find give given let list name "
    "prove read round select show simplify solve sort suppose use using write once please let's"
).split()
PUNCTUATION = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~¿¡«»“”‘’„…–—"
NUMBER, UNIT, NAME = (np.uint64(i) for i in (1, 2, 3))
BITMAP_BITS = 24


def templates(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The three templates, the words' own values, which words open a sentence, and the texts' offsets.

    A template is the hash of each template word, and whether the word fills a slot.  The first
    has slots for names, the second has not, and the third also has them for names that open a sentence.
    """
    codes, vocabulary, offsets = split_words(texts)
    plain = pc.utf8_lower(pc.utf8_trim(vocabulary, PUNCTUATION))
    value = np.array([xxhash.xxh64_intdigest(x) for x in plain.to_pylist()], np.uint64)

    def are(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)

    number, capital, last = are(r"[0-9]"), are(r"^[^\pL]*\p{Lu}"), are(r"[.!?:][^\pL]*$")
    unit = pc.is_in(plain, pa.array(UNITS)).to_numpy(zero_copy_only=False)
    fixed = np.select([number, unit], [NUMBER, UNIT], value)
    slot = (number | unit)[codes]
    opening = np.ones(len(codes) + 1, bool)  # of a sentence or text
    opening[1:] = last[codes]
    opening[offsets] = True
    name = capital[codes] & ~opening[:-1] & ~slot
    common = pc.is_in(plain, pa.array(COMMON)).to_numpy(zero_copy_only=False)
    any_name = capital[codes] & ~(opening[:-1] & common[codes]) & ~slot
    plain_names = fixed[codes]
    forms = [(np.where(name, NAME, plain_names), slot | name), (plain_names, slot),
             (np.where(any_name, NAME, plain_names), slot | any_name)]
    return forms, value[codes], opening, offsets


SENTENCE = 4
#: Kinds of windows: of the first two templates, and of the third alone. Windows of own values have their length.
USUAL, OPENING_NAMES = 0, -1
_WINDOWS = ArrayType(StructType([
    StructField("at", IntegerType()), StructField("kind", IntegerType()), StructField("key", LongType()), StructField("slots", ArrayType(LongType()))]))


def _windows(size: int, bitmap: np.ndarray | None = None, short: Sequence[int] = ()):
    """Windows of each text: first word, template hash and slot values; only those set in ``bitmap``.

    With a bitmap, windows of the ``short`` lengths are added, without one the whole texts under ``size`` words.
    """

    @F.arrow_udf(_WINDOWS)
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            forms, values, opening, offsets = templates(part)
            found: list[list[dict]] = [[] for _ in range(len(part))]
            inner = inside(offsets, size)
            named, plain, opened = (window_hashes(words, size)[inner] for words, _ in forms)
            differ, new = named != plain, (opened != named) & (opened != plain)
            sought = [(USUAL, size, inner, named, forms[0][1]),
                      (USUAL, size, inner[differ], plain[differ], forms[1][1]),
                      (OPENING_NAMES, size, inner[new], opened[new], forms[2][1])]
            filled, own_values = np.concatenate([[0], np.cumsum(forms[1][1])]), np.zeros(len(values), bool)
            heavy = 2 * (filled[inner + size] - filled[inner]) > size
            sought.append((size, size, inner[heavy], window_hashes(values, size)[inner[heavy]], own_values))
            for length in range(1, size) if bitmap is None else short:
                starts = offsets[:-1][np.diff(offsets) == length] if bitmap is None else inside(offsets, length)
                if length < SENTENCE:
                    starts = starts[opening[starts] & opening[starts + length]]
                sought.append((length, length, starts, window_hashes(values, length)[starts], own_values))
            for kind, length, starts, keys, slot in sought:
                if bitmap is not None:
                    bits = keys >> np.uint64(64 - BITMAP_BITS)
                    hit = (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) > 0
                    starts, keys = starts[hit], keys[hit]
                filled = np.concatenate([[0], np.cumsum(slot)])
                telling = 2 * (filled[starts + length] - filled[starts]) <= length
                starts, keys = starts[telling], keys[telling].view(np.int64)
                owners = np.searchsorted(offsets, starts, side="right") - 1
                for owner, start, key in zip(owners.tolist(), starts.tolist(), keys.tolist()):
                    own = slice(start, start + length)
                    found[owner].append({"at": start - int(offsets[owner]), "kind": kind, "key": key,
                                         "slots": values[own][slot[own]].view(np.int64)})
            out += found
        return pa.array(out, pa.list_(pa.struct(
            [("at", pa.int32()), ("kind", pa.int32()), ("key", pa.int64()), ("slots", pa.list_(pa.int64()))])))

    return windows


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Bitmap of the leading bits of all keys, made up on the executors in words of 64 bits."""
    bits = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    rows = (
        windows.select(F.shiftright(bits, 6).alias("word"), bits.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect()
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[[r.word for r in rows]] = [r.bits for r in rows]
    return bitmap.view(np.uint64)


def find_questions(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_run: int = 13,
                   id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaked_items``: the ids of the benchmark's questions in each text, in order."""
    questions = benchmark.select(F.col(f"`{item_col}`").alias("item"),
                                 F.explode(_windows(window)(f"`{item_text_col}`")).alias("w"))
    questions = saved(questions.select("item", F.col("w.at").alias("place"), F.col("w.kind").alias("asked_kind"), F.col("w.key").alias("key"),
                                       F.col("w.slots").alias("asked")), "question-windows")
    short = [n for (n,) in questions.filter(F.col("asked_kind").between(1, window - 1)).select("asked_kind").distinct().collect()]
    place = F.struct("place", (F.col("asked_kind") > 0).alias("verbatim"))

    def counts(name: str) -> list[Column]:
        """Places in a question: those of template windows, and all."""
        return [F.countDistinct(F.when(~F.col("place.verbatim"), F.col("place.place"))).alias(f"{name}_templates"),
                F.countDistinct("place.place").alias(f"{name}_all")]

    needed = questions.select("item", place.alias("place")).groupBy("item").agg(*counts("asked"))
    rows = packed(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    pairs = F.arrays_zip("asked", "given")
    usual = (F.col("kind") != OPENING_NAMES) & (F.col("asked_kind") != OPENING_NAMES)
    matches = (
        rows.select("id", "version", F.explode(_windows(window, _bitmap(questions), short)("text")).alias("w"))
        .select("id", "version", "w.at", "w.kind", F.col("w.key").alias("key"), F.col("w.slots").alias("given"))
        .join(questions, "key")
        .groupBy("id", "version", "item", (F.col("at") - F.col("place")).alias("distance"))
        .agg(F.collect_set(place).alias("places"), F.collect_set(pairs).alias("slots"),
             F.collect_set(F.when(usual, place)).alias("usual_places"),
             F.collect_set(F.when(usual, pairs)).alias("usual_slots"),
             F.collect_set(F.when(F.col("asked") == F.col("given"), place)).alias("verbatim_places"))
    )

    def consistent(slots: str) -> Column:
        filled = F.array_distinct(F.flatten(slots))
        return F.size(F.array_distinct(filled.getField("asked"))) == F.size(filled)

    # Names that open sentences may add windows to an occurrence, never take the others away, and changed values
    # never take away windows in which all values are the question's own.
    changed = F.when(consistent("slots"), F.col("places")).when(consistent("usual_slots"), F.col("usual_places"))
    places = F.coalesce(F.array_union(changed, "verbatim_places"), "verbatim_places")
    matched = (
        matches.select("id", "version", "item", F.explode(places).alias("place"))
        .groupBy("id", "version", "item").agg(*counts("matched"))
    )
    run = F.lit(max(1, min_run - window + 1))
    leaked = (
        matched.join(needed, "item").filter(
            ((F.col("matched_templates") > 0) & (F.col("matched_templates") >= F.least("asked_templates", run)))
            | (F.col("matched_all") >= F.least("asked_all", run)))
        .groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    rows = rows.join(leaked, F.col("id").eqNullSafe(F.col("of_id"))
                     & (F.col("version") == F.col("of_version")), "left")
    none = F.array().cast(leaked.schema["items"].dataType)
    return unpacked(rows, docs, id_col, text_col, leaked_items=F.coalesce("items", none))
