"""Licence look-ups: equal in words means found, one word more or less means not."""

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm.licenses import LICENSE_TEXTS, find_licenses

MIT = (LICENSE_TEXTS / "MIT.txt").read_text()
APACHE = "Licensed under the Apache License, Version 2.0."


def test_whole_texts_and_notices(spark):
    variants = [MIT, "MIT-like header\n" + MIT, "Copyright (c) 1999 A. Nobody\n\n" + MIT.upper(),
                " ".join(MIT.split()), MIT.replace("license", "licence").replace('"', "'"),
                MIT.replace("free of charge", "for a fee"), APACHE, f"Intro.\n# {APACHE.lower()}\nrest\n{APACHE}",
                "Licenced under the Apache Licence, version 2.0", APACHE + " And more.", *ODD_TEXTS]
    docs = clashing(documents(spark, variants), "notices", "digest")
    found = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert [found[i].license for i in range(10)] == [
        "MIT", None, "MIT", "MIT", "MIT", None, "Apache-2.0", None, "Apache-2.0", None]
    assert [tuple(x) for x in found[7].notices] == [(1, "Apache-2.0")]
    assert not any(found[i].license or found[i].notices for i in range(10, len(variants)))
    assert len(found) == len(variants)


def test_own_licences_ties_and_repeated_rows(spark):
    known = spark.createDataFrame(
        [("b", "Same terms"), ("a", "same TERMS."), ("c", None), ("d", "")], "license_id string, text string")
    rows = [(1, "same terms", None, None, None)] * 2 + [(None, "other\nsame terms", None, None, None)]
    docs = spark.createDataFrame(rows, documents(spark, []).schema)
    found = find_licenses(docs, known).collect()
    assert sorted((r.doc_id or 0, r.license, len(r.notices)) for r in found if r.doc_id) == [(1, "a", 0)] * 2
    assert [[tuple(x) for x in r.notices] for r in found if r.doc_id is None] == [[(1, "a")]]
    assert find_licenses(documents(spark, [])).count() == 0


def test_full_texts_and_statements_by_name(spark):
    apache = (LICENSE_TEXTS / "Apache-2.0.txt").read_text()
    expected = {
        apache: "Apache-2.0", apache[:apache.index("APPENDIX")]: "Apache-2.0",
        (LICENSE_TEXTS / "GPL-3.0.txt").read_text(): "GPL-3.0", f"The MIT License (MIT)\n\n{MIT}": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "This file is not licensed under the MIT License.": None,
        "Released under the MITT License.": None}
    found = {r.doc_id: r.license for r in find_licenses(documents(spark, list(expected))).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_known_texts_anywhere(spark):
    """Wrapped, flattened or behind a notice: found at its first line, and not with a word changed."""
    flat, gpl = " ".join(MIT.split()), (LICENSE_TEXTS / "GPL-2.0.txt").read_text()
    expected = {
        f"Copyright (c) 2020 Jane Roe {flat}": [(0, "MIT")],
        f"Read me.\n\n{MIT}\n\nUsage\nfollows": [(2, "MIT")],
        f"Intro and\nthen {flat} More text.": [(1, "MIT")],
        f"MIT License\n\nCopyright (c) 2020 Jane Roe\n\n{MIT}": [],
        f"Intro\n{gpl}\n\nIntro\n\n{MIT}\n{MIT} end": [(1, "GPL-2.0"), (len(gpl.split("\n")) + 4, "MIT")],
        f"Intro {flat.replace('free of charge', 'for a fee')} More.": [],
        f"Intro {flat[:-1]}s": [],
    }
    rows = find_licenses(documents(spark, list(expected))).collect()
    found = {r.doc_id: [tuple(x) for x in r.notices] for r in rows}
    assert [found[i] for i in range(len(expected))] == list(expected.values())
    assert {r.doc_id: r.license for r in rows}[3] == "MIT"
