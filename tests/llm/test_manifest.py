"""Manifests against a tree built row by row, with odd rows and with blocks of several stages."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, clashing
from volspark.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root of a list of nodes, and for each node the siblings of its path."""
    paths = [[] for _ in nodes]
    own = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(own):
            first = k // 8 * 8
            paths[i] += ["".join(nodes[first:k]), "".join(nodes[k + 1:first + 8])]
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        own = [k // 8 for k in own]
    return nodes[0], paths


def brute_force(rows, edit):
    groups, out = {}, []
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    made = {}
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        made[lang] = tree([leaf(r) for r in groups[lang]])
    root, above = tree([made[x][0] for x in langs])
    for lang, upper in zip(langs, above):
        for row, path in zip(groups[lang], made[lang][1]):
            node = leaf((row[0], row[1], edit(row[2])))
            proof = path + upper
            for left, right in zip(proof[::2], proof[1::2]):
                node = digest(left + node + right)
            out.append((row[0] or -1, leaf(row), made[lang][0], root, "".join(proof), node))
    return sorted(out)


@pytest.mark.parametrize("height", [1, 4])
def test_matches_a_tree_built_row_by_row(spark, height):
    # Blocks of 8 leaves give several stages; the made-up rows have nulls, repeated rows and a null id.
    texts = [*ODD_TEXTS[:8], *(f"Text {i}" for i in range(150))]
    rows = [(i, [None, "en", "en", "en", "é", ""][i % 6], t) for i, t in enumerate(texts)] + [(5, "z", "x")] * 3 + [(None, "en", "y")]
    docs = clashing(spark.createDataFrame(rows, "doc_id long, lang string, text string"), "tree", "place", "count")
    found = manifest.build_manifest(docs, FIELDS, edits={"text": F.lower("text")}, height=height).collect()
    assert sorted((r.id or -1, r.leaf, r.subroot, r.root, "".join(r.proof), r.version[-1]) for r in found) == brute_force(
        rows, lambda t: None if t is None else t.lower())


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "a", None, None, None)], SCHEMA)
    found = manifest.build_manifest(one, FIELDS).first()
    assert found.leaf == found.subroot == found.root == found.version[-1] and found.proof == []
    assert manifest.build_manifest(one.limit(0), FIELDS).count() == 0
