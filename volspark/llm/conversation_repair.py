"""Repair of chat logs: the cheapest edits after which user and assistant take turns.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Edits are to delete a turn (3), to insert an empty one (2), to keep one (0),
or to give it another role (2).  Blank turns and repeated ones (role and text seen earlier in the
conversation) must go; a turn that stays though it doesn't end in ``.``, ``!`` or ``?`` costs 1 more.
Of equally cheap repairs, the one whose letters D, I, K, R read least in ASCII order is taken.

Four states tell all that matters of the turns so far, so the cost from a turn to the end is a
vector of four numbers, worked out backwards.  It is stored only at checkpoints, at every
square root of the turns, and the turns between are worked out again while walking forward to
write the edits.  A conversation's turns are dealt out in blocks of the square root of their
number, so that no task holds a long conversation: each block sums up its costs as a matrix, the
matrices give every block the costs behind it, and each block then writes its edits for any state
that it may be entered in.

Defined results: turns are taken by number, nulls first; those of one number stay in the table's
order.  A null role or text counts as an empty one, and an empty role is no sound one.  Turns with a
null conversation are one conversation.  Repeated rows are repeated turns.  Other columns play no
part.  An empty table gives no conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volspark.llm.frames import saved
from volspark.operators.splits import with_global_position

SPACES = " \t\n\x0b\x0c\r"
ROLES = ("", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)  # what an inserted or renamed turn is, by the state before it
MAY_FOLLOW = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))
AT_THE_END = [0, 4, 2, 0]
NEVER = 1 << 60
LEAST_BLOCK = 256

VECTORS = T.ArrayType(T.ArrayType(T.LongType()))
SUM = T.StructType().add("matrix", VECTORS).add("illegal", "long").add("first", "integer").add("last", "integer")
COSTS = T.StructType().add("behind", VECTORS).add("cost", "long").add("illegal", "long")
WAYS = T.ArrayType(T.StructType().add("letters", "string").add("after", "integer"))
EDITED = T.ArrayType(T.StructType().add("edit", "string").add("role", "string").add("row", "long"))


def _edits(turn: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn (its role and fault in one number): letter, cost, and the state after it."""
    role, fault = turn % 4, turn // 4
    edits = [("D", 3, state)]
    if fault in (SOUND, TRUNCATED):
        more = int(fault == TRUNCATED)
        edits += [("K", more, role)] * (role in MAY_FOLLOW[state]) + [("R", 2 + more, FOLLOWS[state])]
    return edits


EDITS = [[_edits(turn, state) for state in range(4)] for turn in range(16)]


def costs_before(turn: int, after: list[int]) -> list[int]:
    """Least cost from before a turn to the end, by state, from the costs after it."""
    costs = [min(cost + after[then] for _, cost, then in EDITS[turn][state]) for state in range(4)]
    for _ in range(2):  # turns inserted before it: two at most are of use
        costs = [min(cost, 2 + costs[then]) for cost, then in zip(costs, FOLLOWS)]
    return costs


def costs_through(turns: list[int]) -> list[list[int]]:
    """Least cost from each state before the turns to each state right after them."""
    ends = []
    for end in range(4):
        costs = [0 if state == end else NEVER for state in range(4)]
        for turn in reversed(turns):
            costs = costs_before(turn, costs)
        ends.append(costs)
    return [[min(ends[end][state], NEVER) for end in range(4)] for state in range(4)]


def cheapest_edits(turns: list[int], behind: list[int], state: int, last: bool) -> tuple[str, int]:
    """The least letters of the cheapest edits, and the state after them; ``behind`` are the costs after the turns."""
    step = max(1, math.isqrt(len(turns)))
    checkpoints, costs = {len(turns): behind}, behind
    for i in reversed(range(len(turns))):
        costs = costs_before(turns[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    letters = []
    for first in range(0, len(turns), step):
        block = turns[first:first + step]
        costs = [checkpoints[first + len(block)]]
        for turn in reversed(block):
            costs.append(costs_before(turn, costs[-1]))
        for turn in block:
            here, after = costs.pop(), costs[-1]
            letter = ""
            while letter in ("", "I"):
                fits = [(x, then) for x, cost, then in EDITS[turn][state] if cost + after[then] == here[state]]
                if 2 + here[FOLLOWS[state]] == here[state]:
                    fits.append(("I", FOLLOWS[state]))
                letter, state = min(fits)
                letters.append(letter)
    while last and AT_THE_END[state]:
        letters.append("I")
        state = FOLLOWS[state]
    return "".join(letters), state


def is_illegal(role: int, following: int) -> bool:
    return (role, following) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))


@F.pandas_udf(SUM)
def _summed_up(blocks: pd.Series) -> pd.DataFrame:
    rows = []
    for turns in blocks:
        roles = [t % 4 for t in turns]
        rows.append((costs_through(list(turns)), sum(map(is_illegal, roles, roles[1:])), roles[0], roles[-1]))
    return pd.DataFrame(rows, columns=["matrix", "illegal", "first", "last"])


@F.pandas_udf(COSTS)
def _costs_behind(conversations: pd.Series) -> pd.DataFrame:
    """For each block of a conversation the costs behind it; the cost of all; and the illegal neighbours."""
    rows = []
    for blocks in conversations:
        behind = [AT_THE_END]
        for b in reversed(blocks):
            behind.append([min(int(c) + after for c, after in zip(costs, behind[-1])) for costs in b["matrix"]])
        seams = sum(is_illegal(a["last"], b["first"]) for a, b in zip(blocks, blocks[1:]))
        rows.append((behind[-2::-1], behind[-1][START], sum(b["illegal"] for b in blocks) + seams))
    return pd.DataFrame(rows, columns=["behind", "cost", "illegal"])


@F.pandas_udf(WAYS)
def _edits_by_state(turns: pd.Series, behind: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("letters", "after"), cheapest_edits(list(t), list(map(int, b)), state, end)))
                       for state in range(4)] for t, b, end in zip(turns, behind, last)], dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _entered_in(conversations: pd.Series) -> pd.Series:
    """The state in which each block of a conversation is entered."""
    rows = []
    for blocks in conversations:
        states = [START]
        for after in blocks:
            states.append(int(after[states[-1]]))
        rows.append(states[:-1])
    return pd.Series(rows, dtype=object)


@F.pandas_udf(EDITED)
def _edited_turns(letters: pd.Series, state: pd.Series, turns: pd.Series, rows: pd.Series) -> pd.Series:
    """Each edit with the role that it gives (null: the turn's own) and the row that it is made to."""
    out = []
    for edits, now, codes, ids in zip(letters, state, turns, rows):
        made, k = [], 0
        for edit in edits:
            row, given = None, None
            if edit in "IR":
                now = FOLLOWS[now]
                given = ROLES[now]
            elif edit == "K":
                now = codes[k] % 4
            if edit != "I":
                row, k = int(ids[k]), k + 1
            made.append({"edit": edit, "role": given, "row": row})
        out.append(made)
    return pd.Series(out, dtype=object)


def _blocks(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations with their counts, and their turns in blocks, one row each."""
    ended = F.rtrim("text", F.lit(SPACES))
    light = turns.select(
        "conv", "turn", "row", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("said"),
        F.coalesce(F.array_position(F.array(*(F.lit(r[:1]) for r in ROLES[1:])), F.left("role", F.lit(1))), F.lit(0))
        .cast("int").alias("kind"),
        (ended == "").alias("blank"), (~F.right(ended, F.lit(1)).isin(*".!?")).alias("truncated"))
    placed = with_global_position(light, [F.asc_nulls_first("conv"), F.asc_nulls_first("turn"), F.asc("row")])
    conversations = saved(placed.groupBy("conv").agg(
        F.min("position").alias("start"), F.count(F.lit(1)).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")), "conversations")
    repeated = saved(placed.groupBy(F.col("conv").alias("in"), F.col("said").alias("again")).agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1"), "repeated-turns")
    marked = (placed.join(repeated, F.col("conv").eqNullSafe(F.col("in")) & (F.col("said") == F.col("again")), "left")
              .join(conversations.select(F.col("conv").alias("of"), "start", "turns"), F.col("conv").eqNullSafe(F.col("of"))))
    fault = (F.when(F.col("blank"), BLANK).when(F.col("position") > F.col("first"), DUPLICATE)
             .when(F.col("truncated"), TRUNCATED).otherwise(SOUND))
    size = F.greatest(F.lit(LEAST_BLOCK), F.ceil(F.sqrt("turns")))
    blocks = marked.groupBy("start", F.floor((F.col("position") - F.col("start")) / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", (F.col("kind") + 4 * fault).alias("code"), "row"))).alias("own"),
        *(F.count_if(fault == kind).alias(name) for name, kind in
          (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))))
    return conversations, saved(blocks.select(
        "*", F.col("own.code").alias("codes"), F.col("own.row").alias("rows"), _summed_up("own.code").alias("sum")).drop("own"),
        "turn-blocks")


def _by_conversation(blocks: DataFrame, *columns: str):
    """One row per conversation, with the named columns of all its blocks in their order."""
    return blocks.groupBy("start").agg(F.array_sort(F.collect_list(F.struct("block", *columns))).alias("blocks"))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Per conversation its faults, cost and edits; and its turns with the edit made to each.

    First table: ``conv``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by their
    first fault), ``illegal`` (neighbours of wrong roles), ``cost``, ``audit`` (the edits' letters).  Second table:
    ``conv``, ``block`` and ``place`` (the order), ``edit``, ``role``, ``text``; deleted turns have the edit D.
    """
    rows = saved(turns.select(
        F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), F.monotonically_increasing_id().alias("row"),
        *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text")))),
        "turns")
    conversations, blocks = _blocks(rows)

    costs = _by_conversation(blocks.select("start", "block", "sum.*"), "matrix", "illegal", "first", "last").select(
        "start", _costs_behind("blocks").alias("costs"))
    costs = saved(costs, "conversation-costs")
    behind = costs.select("start", F.posexplode("costs.behind").alias("block", "behind"), F.size("costs.behind").alias("blocks"))
    ways = saved(blocks.drop("sum").join(behind, ["start", "block"]).withColumn(
        "ways", _edits_by_state("codes", "behind", F.col("block") == F.col("blocks") - 1)).drop("behind", "blocks"), "edit-ways")
    entered = _by_conversation(ways.select("start", "block", F.col("ways.after").alias("after")), "after").select(
        "start", F.posexplode(_entered_in("blocks.after")).alias("block", "state"))
    chosen = saved(ways.join(entered, ["start", "block"]).withColumn("letters", F.col("ways")[F.col("state")].letters).drop("ways"),
                   "edits")

    sums = chosen.groupBy("start").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "letters"))).letters, "").alias("audit"))
    summary = conversations.join(sums, "start").join(costs, "start").select(
        "conv", "gaps", "blank", "duplicate", "truncated", "costs.illegal", "costs.cost", "audit")
    edited = chosen.select("start", "block", F.posexplode(_edited_turns("letters", "state", "codes", "rows")).alias("place", "made"))
    texts = rows.select("row", F.col("role").alias("own_role"), "text")
    repaired = edited.select("start", "block", "place", "made.*").join(texts, "row", "left").join(
        conversations.select("start", "conv"), "start").select(
        "conv", "block", "place", "edit", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return summary, repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's sorted lines, joined by line breaks; only the running digest is held."""
    current, digest = None, None
    for batch in batches:
        convs, done = batch["conv"], []
        for i, (conv, line) in enumerate(zip(convs.to_pylist(), batch["line"].to_pylist())):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], convs.type), pa.array([d for _, d in done], pa.string())],
                                         names=["conv", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], convs.type), pa.array([digest.hexdigest()])], names=["conv", "sha256"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines.

    A digest is a chain, so one task reads a conversation's turns one after another, but keeps none of them.
    """
    lines = repaired.filter("edit != 'D'").select("conv", "block", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "block", "place")
    return ordered.select("conv", "line").mapInArrow(_digests, f"conv {repaired.schema['conv'].dataType.simpleString()}, sha256 string")
