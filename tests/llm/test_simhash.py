"""SimHash fingerprints, links and groups against plain re-statements over all pairs."""

import random
import re

import pytest
import xxhash

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm.components import components
from volspark.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicates


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 5) for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:-1], "changed"]),
             " ".join(base[:200]), *ODD_TEXTS]
    prints = [plain_fingerprint(text) for text in texts]
    ids = range(len(texts))
    near = [(i, j) for i in ids for j in ids if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = near_duplicates(clashing(documents(spark, texts), "fingerprint", "node")).collect()
    assert {r.doc_id: r.fingerprint for r in found} == dict(enumerate(map(signed, prints)))
    assert {r.doc_id: r.component_id for r in found} == groups(ids, near)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    """A crowded key (900 fingerprints in 13 bits) takes the masked way, scattered ones the join."""
    rng = random.Random(distance)
    values = {rng.getrandbits(13) << 40 for _ in range(900)} if distance < 3 else set()
    for _ in range(120):
        value = rng.getrandbits(64)
        values |= {value, *(value ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 5))}
    values = sorted(map(signed, values))
    near = [(a, b) for i, a in enumerate(values) for b in values[i:] if ((a ^ b) % 2**64).bit_count() <= distance]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "value long"), distance)
    pairs = [tuple(r) for r in links.collect()]
    assert set(pairs) <= set(near)
    assert groups(values, pairs) == groups(values, near)


def test_components_of_long_paths(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 300)
    links = list(zip(nodes[:200], nodes[1:200])) + [(nodes[250], nodes[251]), (nodes[260], nodes[260])]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == groups({n for link in links for n in link}, links)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "same text here", None, None, None)] * 2 + [
        (2, "same text here", None, None, None), (None, "same text here", None, None, None),
        (None, "another one altogether", None, None, None), (9, "and a third text", "en", None, None)]
    docs = clashing(spark.createDataFrame(rows, documents(spark, []).schema), "fingerprint")
    found = keep_one_per_group(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [
        (0, "another one altogether"), (2, "same text here"), (9, "and a third text")]
    assert keep_one_per_group(documents(spark, [])).count() == 0
