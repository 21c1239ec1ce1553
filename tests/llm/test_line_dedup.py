"""Shared-line removal against a line-by-line re-statement."""

from collections import defaultdict

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm.line_dedup import drop_shared_lines

FOOTER = "Please read our terms of use"
TEXTS = [
    f"one\n{FOOTER}\n{FOOTER}", f"  {FOOTER.upper()}\t\ntwo", f"three\n\n{FOOTER}", f"{FOOTER}\nfour\n",
    "Only two documents have this line", "Only two documents have this line",
    "short line\n" * 3, "short line", "SHORT LINE", "É" * 20, "É" * 20, "É" * 20, "é" * 20, *ODD_TEXTS,
]


def brute_force(texts, min_docs=3, min_chars=20):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if c.isascii() else c for c in line)

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept))
    return out


def test_matches_brute_force_with_odd_texts(spark):
    found = drop_shared_lines(documents(spark, TEXTS)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == brute_force(TEXTS)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, FOOTER, None, None, None)] * 2 + [(None, FOOTER, "en", None, None), (7, FOOTER, None, None, None)]
    docs = clashing(spark.createDataFrame(rows, documents(spark, []).schema), "line", "dropped")
    found = drop_shared_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.key) for r in found.collect()) == [
        (0, "", "own key"), (1, "", "own key"), (1, "", "own key"), (7, FOOTER, "own key")]


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0
