"""License notices in documents; all texts are made up for the test."""

from __future__ import annotations

import pytest

from tidecount.llm.license_texts import NOTICES
from tidecount.llm.licenses import find_licenses

FILL = "words that say nothing about terms of use. " * 5


def test_finds_notices_and_their_places(spark):
    texts = {
        1: FILL + "Released under the MIT License.",
        2: "É " + FILL + "\nthis WORK is now licensed under the GNU General Public License version 3\n" + FILL,
        3: FILL,
        4: None,
        5: "",
        6: "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0." + FILL,
        7: "Released under",
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, license string")
    rows = find_licenses(docs).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(1, "MIT"), (2, "GPL-3.0"), (6, "CC-BY-NC-4.0"), (6, "Apache-2.0")}
    assert all(texts[r.doc_id].encode()[r.start : r.end].decode() == r.notice for r in rows)
    assert next(r.notice for r in rows if r.doc_id == 2).startswith("this WORK is now")
    assert all(0.8 <= r.coverage <= 1 for r in rows)


def test_own_templates(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b x y")], "doc_id long, text string")
    assert [(r.doc_id, r.license, r.start, r.end) for r in find_licenses(docs, {"own": "A, b c d!"}).collect()] == [(1, "own", 0, 7)] * 2
    with pytest.raises(Exception, match="fewer than 3 words"):
        find_licenses(docs, {"tiny": "a b"}).collect()


def test_versions_and_variants_are_told_apart(spark):
    texts = {
        "This program is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "Licensed under GNU Lesser General Public License v2.1": {"LGPL-2.1"},
        "This work is licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0"},
        "Licensed under CC BY-NC-SA 3.0": {"CC-BY-NC-SA-3.0"},
        "Released under the ISC License.": {"ISC"},
        "Licensed under the Apache License, Version 1.1.": set(),
    }
    docs = spark.createDataFrame([(t,) for t in texts], "doc_id string").selectExpr("doc_id", "doc_id AS text")
    found = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert found == {(t, x) for t, licenses in texts.items() for x in licenses}


def test_whole_notices_are_found_whole(spark):
    rows = [(license, max(notices, key=len).replace("=", "").strip()) for license, notices in NOTICES.items()]
    found = find_licenses(spark.createDataFrame([(k, FILL + t + " " + FILL) for k, t in rows], "doc_id string, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(k, k) for k, _ in rows}
    assert {r.doc_id: r.notice.strip(' ."<>/') for r in found if r.coverage == 1} == {k: t.strip(' ."<>/') for k, t in rows}
