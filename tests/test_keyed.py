"""Two-level running totals and merges against brute-force Python on hand-made rows."""

from __future__ import annotations

import random

from tidecount.functions.render import pair_text
from tidecount.operators.keyed import merge_first, running_count_within, running_total
from tidecount.operators.tokenize import explode_tokens
from tidecount.sources.tables import literal_lines


def test_counts_go_on_from_line_to_line(spark):
    toks = explode_tokens(literal_lines(spark, ["Ebb, flow; ebb", "", "flow EBB 7"]), "value", keep=["seq"])
    rows = running_total(toks, ["word"], ["seq", "pos"]).orderBy("seq", "pos").select("seq", pair_text("word", "count").alias("t"))
    assert [tuple(r) for r in rows.collect()] == [(0, "(ebb,1)"), (0, "(flow,1)"), (0, "(ebb,2)"), (2, "(flow,2)"), (2, "(ebb,3)"), (2, "(7,1)")]


def test_hot_key_over_many_chunks_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 40)}"
        rows.append((i * 3 + rng.randint(0, 2), key, rng.randint(-5, 50)))
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint")
    got = running_total(df, ["key"], ["seq"], value="v", out="total", chunks=17).collect()
    expected, totals = {}, {}
    for seq, key, v in sorted(rows):
        totals[key] = totals.get(key, 0) + v
        expected[seq] = totals[key]
    assert {r.seq: r.total for r in got} == expected


def test_counts_within_seconds_match_brute_force_when_one_is_crowded(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abc"), rng.choice([7, 7, 7, *range(40)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq bigint, word string, time bigint")
    expected, totals = {}, {}
    for seq, *key in rows:
        expected[seq] = totals[tuple(key)] = totals.get(tuple(key), 0) + 1
    for most in (100, 10_000):
        got = running_count_within(df, "time", ["word"], ["seq"], most=most).collect()
        assert {r.seq: r["count"] for r in got} == expected


def test_carry_takes_first_row_of_key(spark):
    rows = [(5, "a", 1, "x5"), (1, "a", 2, "x1"), (3, "b", 3, "y3"), (9, "a", 4, "x9"), (2, "b", 5, "y2")]
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint, tag string")
    got = {r.seq: (r.total, r.tag) for r in running_total(df, ["key"], ["seq"], value="v", out="total", carry=["tag"], chunks=3).collect()}
    assert got == {1: (2, "x1"), 5: (3, "x1"), 9: (7, "x1"), 2: (5, "y2"), 3: (8, "y2")}


def test_merge_keeps_first_record(spark):
    rows = [(3, "w", 2, 30, "c"), (1, "w", 5, 10, "a"), (2, "v", 1, None, None), (1, "w", 5, 10, "a")]
    df = spark.createDataFrame(rows, "seq bigint, word string, count int, time bigint, dt string")
    got = {r.word: (r["count"], r.time, r.dt) for r in merge_first(df, ["word"], "count", "seq", ["time", "dt"]).collect()}
    assert got == {"w": (12, 10, "a"), "v": (1, None, None)}
