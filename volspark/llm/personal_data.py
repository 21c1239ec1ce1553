"""Personal data in documents: certain patterns, and spans that a trained classifier adds.

E-mail addresses, IP addresses, payment cards and phone numbers in full form are always
reported.  Less certain forms (local phone numbers, spelled-out addresses, national ids, bank account
numbers) are candidates, unless their digits rule them out: wrong check digits or letters, and ranges
that are never given out.  On every candidate and certain span three labelers vote for, against or not at
all: the strict pattern, a gazetteer of known and reserved values, and the words before it.
Expectation-maximisation over the vote counts of the whole corpus estimates how reliable each
labeler is, and so the chance that a span is personal data.  These chances train a logistic
span classifier, which sees all votes and decides on the candidates.

Only counts of votes and features leave the executors; they are a few hundred rows at most.

Defined results: null and empty texts have no spans; candidates that overlap a certain span
are left out.  Repeated rows and null ids are rows like any other.  Positions count code points, with
exclusive ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, StringType, StructField, StructType)

from volspark.llm.frames import packed, unpacked

CERTAIN = ("email", "ip", "card", "phone")
POSSIBLE = ("bank_account", "email_spelled", "national_id", "phone_local")
KINDS = CERTAIN + POSSIBLE
N_INPUTS = len(KINDS) + 13  # with votes for and against of three labelers, six features and a constant

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(
    r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]+)+")
# National ids of the United States, the United Kingdom and Spain.
_NATIONAL = re.compile(r"(?<![\w.+-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[A-D]|[0-9]{8}-?[A-Z])(?![\w-])")
# Local phone numbers of North America, and of France.
_LOCAL_PHONE = re.compile(r"(?<![\w.+(-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:([ .])[0-9]{2})(?:\1[0-9]{2}){3})(?![\w-])")
_ACCOUNT = re.compile(r"(?<![\w-])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\w-])")
SPANISH_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

#: Words before a span that speak for its kind, and words that speak against any.
CUES = {
    "email": "mail email contact write", "ip": "ip address host login client", "card": "card visa mastercard pay",
    "phone": "phone call tel fax mobile cell", "national_id": "ssn social security taxpayer id insurance dni nif",
    "bank_account": "iban account bank konto compte cuenta",
}
AGAINST = "version release isbn issn order invoice item part model figure table page section".split()
TOP_DOMAINS = "com org net edu gov io info eu de fr es it nl uk ch at us ca au jp cn in br".split()
RESERVED_DOMAINS = "example.com example.org example.net localhost invalid test".split()

#: Digits of ids and accounts that stand in forms and manuals as examples.
KNOWN_SAMPLES = ("078051120", "219099999", "123456789", "12345678", "123456", "89370400440532013000")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of addresses, found from their at signs, so that long runs of letters cost nothing."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            out.append((start, domain.end()))
        done = domain.end() if start < at and domain else at + 1
        at = text.find("@", done)
    return out


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the certain kinds, each kind from left to right without overlaps."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *x.span()) for x in _IP.finditer(text) if all(
        len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in x[0].split("."))]
    for x in _CARD.finditer(text):
        digits = x[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *x.span()))
    found += [("phone", *x.span()) for x in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, x[0])) <= 15]
    return found


def right_account(number: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    number = number.replace(" ", "")
    return 15 <= len(number) <= 34 and int("".join(str(int(x, 36)) for x in number[4:] + number[:4])) % 97 == 1


def possible_national_id(number: str) -> bool:
    """Whether a national id can have been given out: its ranges, or its check letter."""
    if number[0].isalpha():
        return not set(number[:2]) & set("DFIQUV") and number[1] != "O" and number[:2] not in ("BG", "GB", "KN", "NK", "NT", "TN", "ZZ")
    if number[-1].isalpha():
        return number[-1] == SPANISH_CHECK_LETTERS[int(number[:8]) % 23]
    area, group, serial = number.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def possible_spans(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of the possible kinds that overlap no certain span."""
    found = []
    if "[at]" in text or "(at)" in text:
        found += [("email_spelled", *x.span()) for x in _SPELLED.finditer(text)]
    found += [("bank_account", *x.span()) for x in _ACCOUNT.finditer(text) if right_account(x[0])]
    found += [("national_id", *x.span()) for x in _NATIONAL.finditer(text) if possible_national_id(x[0])]
    found += [("phone_local", *x.span()) for x in _LOCAL_PHONE.finditer(text) if x[1] or x[0].lstrip("(")[0] not in "01"]
    return [x for x in found if not any(x[1] < end and start < x[2] for _, start, end in certain)] if found else []


def _gazetteer(kind: str, span: str) -> int:
    digits = re.sub(r"[^0-9]", "", span)
    if kind == "email":
        domain = span.rpartition("@")[2].lower()
        return -1 if domain.endswith(tuple(RESERVED_DOMAINS)) else int(domain.rpartition(".")[2] in TOP_DOMAINS)
    if kind == "email_spelled":
        return int(re.split(r"[\])] ?", span)[-1].lower() in TOP_DOMAINS)
    if kind == "ip":
        return -1 if re.match(r"0*(10|127|0|255|192\.0*168)\.", span) else 1
    if kind == "card":
        return 1 if digits[0] in "3456" else -1
    if kind == "phone_local":
        return -1 if digits[-7:-4] == "555" else 1
    if kind == "phone":
        return -1 if digits[-10:-7][:1] in ("0", "1") else 1
    return -1 if digits in KNOWN_SAMPLES else 1


def votes_and_features(text: str, kind: str, start: int, end: int) -> str:
    """Votes of pattern, gazetteer and context (+, - or 0), then the kind and yes-no features of a span."""
    span, words = text[start:end], re.findall(r"[a-z]+", text[max(0, start - 40):start].lower())[-4:]
    cues = CUES.get(kind, CUES[kind.partition("_")[0]] if kind.partition("_")[0] in CUES else "").split()
    cue, against = bool(set(words) & set(cues)), bool(set(words) & set(AGAINST))
    strict = kind in (*CERTAIN, "bank_account", "national_id") or len(set(re.findall(r"[ .-]", span.partition(")")[2] or span))) == 1
    votes = (1 if strict else -1, _gazetteer(kind, span), 1 if cue else -1 if against else 0)
    flags = (cue, against, text[max(0, start - 2):start].rstrip()[-1:] in (":", "="),
             text[max(0, start - 1):start] in ("", "\n"), len(set(re.sub(r"\D", "", span))) == 1, strict)
    return "".join("-0+"[v + 1] for v in votes) + kind + "".join(map(str, map(int, flags)))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that spans with each row of votes (-1, 0, 1) are personal data, by expectation-maximisation."""
    chance = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        logs = []
        for share in (1 - chance, chance):
            weight = counts * share
            total = np.log(weight.sum() + 1)
            for column in votes.T:
                tally = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                total = total + np.log(tally / tally.sum())[column + 1]
            logs.append(total)
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance


def _inputs(keys: list[str]) -> np.ndarray:
    """Inputs of the classifier: kind, votes for and against, features, and a constant."""
    return np.array([[*(key[3:-6] == kind for kind in KINDS), *(vote == sign for vote in key[:3] for sign in "+-"),
                      *map(int, key[-6:]), 1] for key in keys], float)


def fit(counted: dict[str, int]) -> np.ndarray:
    """Weights of the span classifier, from how often each combination of votes and features occurs."""
    keys = sorted(counted)
    if not keys:
        return np.zeros(N_INPUTS)
    counts = np.array([counted[key] for key in keys], float)
    chance = reliabilities(np.array([["-0+".index(v) - 1 for v in key[:3]] for key in keys]), counts)
    inputs, share, weights = _inputs(keys), counts / counts.sum(), np.zeros(N_INPUTS)
    for _ in range(30):  # Newton steps with a small ridge
        guess = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (share * (guess - chance)) + 1e-4 * weights
        curve = (inputs * (share * guess * (1 - guess))[:, None]).T @ inputs + 1e-4 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _per_text(result, function: Callable[[str], list], kind: pa.DataType):
    @F.arrow_udf(result)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text) if text else [] for text in texts.to_pylist()], kind)

    return apply


def _counted(text: str) -> list[str]:
    certain = certain_spans(text)
    return [votes_and_features(text, *span) for span in certain + possible_spans(text, certain)]


_SPAN = [("kind", StringType(), pa.string()), ("start", IntegerType(), pa.int32()),
         ("end", IntegerType(), pa.int32()), ("certain", BooleanType(), pa.bool_())]


def find_personal_data(docs: DataFrame, least_chance: float = 0.9, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` of personal data: kind, start, end and whether it is of a certain kind.

    Spans are ordered by kind, then start.  ``least_chance`` is what the classifier must give
    a span of a less certain kind.
    """
    rows = packed(docs, id_col, text_col)
    keys = rows.select(F.explode(_per_text(ArrayType(StringType()), _counted, pa.list_(pa.string()))("text")).alias("k"))
    weights = fit({r.k: r["count"] for r in keys.groupBy("k").count().collect()})
    least = float(np.log(least_chance / (1 - least_chance)))

    def spans(text: str) -> list[dict]:
        certain = certain_spans(text)
        added = [x for x in possible_spans(text, certain)
                 if (_inputs([votes_and_features(text, *x)]) @ weights)[0] >= least]
        return [{"kind": kind, "start": start, "end": end, "certain": kind in CERTAIN}
                for kind, start, end in certain + added]

    found = _per_text(ArrayType(StructType([StructField(n, t) for n, t, _ in _SPAN])), spans,
                      pa.list_(pa.struct([(n, t) for n, _, t in _SPAN])))
    return unpacked(rows.withColumn("spans", found("text")), docs, id_col, text_col, spans=F.col("spans"))
