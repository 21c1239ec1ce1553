"""Spans of personal data against the plain patterns. All addresses and numbers are made up."""

import random
import re

import numpy as np

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm.personal_data import certain_spans, find_personal_data, luhn, reliabilities

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    digits = lambda x: re.sub("[^0-9]", "", x)
    keep = {"email": (EMAIL, lambda x: True), "ip": (IP, lambda x: all(int(p) <= 255 for p in x.split("."))),
            "card": (CARD, lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
            "phone": (PHONE, lambda x: 9 <= len(digits(x)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in keep.items()
            for m in re.finditer(pattern, text) if good(m[0])]


def test_certain_spans_are_the_patterns():
    rng = random.Random(8)
    parts = ["@", ".", "a", "b-c", " ", "\n", "+", "1", "25", "255", "300", "(", ")", "-", "é", "4111111111111111",
             "+44 20 7946 0958", "x@y.org", "10.0.0.1", "%", "_"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert certain_spans(text) == plain_spans(text), text
    assert certain_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_classifier_adds_likely_spans(spark):
    rng = random.Random(3)
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(600, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"Please call {number()} or write to u{i}@mail.org today" for i in range(200)]
    texts += [f"see version 012.555 {rng.randint(1000, 9999)} of it" for _ in range(100)] + ODD_TEXTS
    docs = clashing(documents(spark, texts), "spans", "k")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.certain] == plain_spans(r.text or "")
    added = [[s.kind for s in r.spans if not s.certain] for r in sorted(rows, key=lambda r: r.doc_id)]
    assert added == [["phone_local"]] * 200 + [[]] * (len(texts) - 200)
    assert find_personal_data(documents(spark, [])).count() == 0


def test_more_kinds_and_impossible_numbers(spark):
    """Ids and accounts with right check digits are added, and those that cannot exist are not."""
    good = {"SSN 212-45-6781": "national_id", "national insurance QQ": None, "insurance AB 12 34 57 C": "national_id",
            "DNI 87654321X": "national_id", "IBAN GB82 WEST 1234 5698 7654 32": "bank_account",
            "iban FR1420041010050500013M02606": "bank_account", "tel 01 42 68 53 00": "phone_local"}
    bad = ["SSN 000-45-6789", "SSN 666-45-6789", "SSN 912-45-6789", "SSN 212-00-6789", "insurance BG 12 34 57 C",
           "DNI 87654321A", "IBAN GB83 WEST 1234 5698 7654 32", "tel 112.555 1234"]
    rows = find_personal_data(documents(spark, [*good, *bad] + [f"mail to u{i}@mail.org" for i in range(50)])).collect()
    added = {r.text: [s.kind for s in r.spans if not s.certain] for r in rows}
    assert {text: added[text] for text in good} == {text: [kind] if kind else [] for text, kind in good.items()}
    assert not any(added[text] for text in bad)


def test_reliabilities_follow_the_better_labelers():
    rng = np.random.default_rng(0)
    truth = rng.random(5000) < 0.4
    right = lambda share: np.where(rng.random(5000) < share, 2 * truth - 1, 1 - 2 * truth)
    votes, counts = np.unique(np.stack([right(0.95), right(0.9), right(0.6)], axis=1), axis=0, return_counts=True)
    chance = dict(zip(map(tuple, votes.tolist()), reliabilities(votes, counts.astype(float))))
    assert chance[1, 1, -1] > 0.9 and chance[-1, -1, 1] < 0.1 and chance[1, -1, 1] > chance[-1, 1, -1]
