"""Fill-in-middle texts against a plain computation; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidecount.llm.fill_in_middle import count_units, fill_in_middle, fill_in_middle_digests, restore_text


def plain(key, text, percent=90, suffix_first=20):
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    rnd = random.Random(1)
    parts = ["a", "é", "日", "😀", "\n", "\r\n", " ", "$1", "\\", "<", "P>", "\x00", "é", "{2}"]
    texts = [None, "", "<P>", "a<S>b", "<", "<P", "😀", "\n", "x" * 999, "😀" * 1000, "y\n" * 1000 + "z", "long é😀\n" * 60000]
    texts += ["".join(rnd.choices(parts, k=rnd.randrange(60))) for _ in range(300)]
    return [*enumerate(texts), (None, "no key"), (7, "a key again"), (7, "a key again")]


def test_equals_plain_slicing(spark):
    docs = spark.createDataFrame([(k, t, "x", "y", 1) for k, t in rows()], "doc_id long, text string, form string, t string, n int")
    got = fill_in_middle(docs).withColumn("again", restore_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr((k, *plain(k, t))) for k, t in rows())
    assert sorted(r.again for r in got) == sorted(t or "" for _, t in rows())
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_digests(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = [(k, *p[:4], sha(p[4]), sha(t or "")) for k, t in rows() for p in [plain(k, t)]]
    assert sorted(map(repr, map(tuple, fill_in_middle_digests(docs).collect()))) == sorted(map(repr, want))
    assert fill_in_middle_digests(docs.where("false")).collect() == []


@pytest.mark.parametrize("marks", [("<P>", "<S>", "<M>"), ("$1", "\\S", "(M)")])
def test_other_units_and_marks(spark, marks):
    words = " ".join(f"w{i}" for i in range(2500))
    docs = spark.createDataFrame([(i, words) for i in range(30)], "doc_id long, text string")
    got = fill_in_middle(docs, percent=100, marks=marks, unit=r"\S+\s*").withColumn("again", restore_text(F.col("output"), F.col("form"), marks))
    for r in got.collect():
        assert (r.n, r.again) == (2500, words)
        assert len(r.output.split(marks[2])[1].split()) == r.middle_units
    assert docs.select(count_units(F.col("text"))).first()[0] == len(words)
