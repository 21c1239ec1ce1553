"""Conversation repair against a search over all edits; the chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from tests.llm.rows import clashing
from volspark.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(turns):
    """Counts, cost, audit and repaired text by uniform-cost search over whole edit strings."""
    seen, faults = set(), []
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 3 * len(turns) + 4:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, roles + role[0], (*kept, f"{role}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, kept))
            if faults[i] in ("", "t"):
                more = cost + (faults[i] == "t")
                heapq.heappush(heap, (more, audit + "K", i + 1, roles + (role[:1] or "?"), (*kept, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, audit + "R", i + 1, roles + new[0], (*kept, f"{new}:{text}")))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(x) for x in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def found(turns):
    summary, repaired = repair.repair_conversations(turns)
    digests = {r.conv: r.sha256 for r in repair.transcript_digests(repaired).collect()}
    return {r.conv: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                     digests.get(r.conv, hashlib.sha256(b"").hexdigest())) for r in summary.collect()}


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "", "tool"], ["Hi.", "Yes!", "So what", " \n", "", "Why? ", "No.\x0b"]
    return [[(rng.choices(roles, [5, 5, 1, 1, 1])[0], rng.choice(texts) + rng.choice(["", f"{i}."])) for i in range(n % 6)]
            for n in range(150)]


def test_cheapest_least_edits(spark, conversations):
    rows = [(k, i, role, text) for k, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = clashing(spark.createDataFrame(rows, SCHEMA), "block", "start", "conv", "place")
    assert found(table) == {k: brute_force(turns) for k, turns in enumerate(conversations) if turns}


def test_blocks_change_nothing(conversations):
    """Long conversations are worked out in blocks; their edits are those of the whole."""
    for turns in ([rng.choice([1, 2, 3, 4, 9, 10, 14, 15]) for _ in range(60)] for rng in map(random.Random, range(40))):
        whole, _ = repair.cheapest_edits(turns, repair.AT_THE_END, repair.START, True)
        blocks, behind = [turns[i:i + 7] for i in range(0, len(turns), 7)], [repair.AT_THE_END]
        for block in reversed(blocks):
            behind.append([min(a + b for a, b in zip(row, behind[-1])) for row in repair.costs_through(block)])
        state, letters = repair.START, ""
        for k, block in enumerate(blocks):
            part, state = repair.cheapest_edits(block, behind[-2 - k], state, k == len(blocks) - 1)
            letters += part
        assert letters == whole


def test_long_conversation_nulls_and_repeated_rows(spark):
    long = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(2000)] + [(1, 2000, "user", "Turn 0.")]
    rows = [*long, (None, None, None, None), (None, 4, "user", "Hi."), (None, 1, "user", "Hi."), (None, 1, "user", "Hi.")]
    summary, _ = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    by_conv = {r.conv: r for r in summary.collect()}
    assert by_conv[1].audit == "K" * 2000 + "D" and (by_conv[1].duplicate, by_conv[1].illegal) == (1, 0)
    odd = by_conv[None]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.illegal, odd.cost, odd.audit) == (2, 1, 2, 3, 11, "DKDDI")


def test_empty_table(spark):
    summary, repaired = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert summary.count() == repair.transcript_digests(repaired).count() == 0
