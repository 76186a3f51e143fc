"""Tokenizer behaviour on hand-made lines, including the edge cases of the raw split."""

from __future__ import annotations

from tidecount.operators.keyed import grouped_sum
from tidecount.operators.tokenize import explode_tokens
from tidecount.sources.tables import literal_lines


def _pieces(spark, lines, keep_empty=False):
    df = literal_lines(spark, lines)
    rows = explode_tokens(df, "value", keep=["seq"], keep_empty=keep_empty).orderBy("seq", "pos").collect()
    out = {}
    for r in rows:
        out.setdefault(r.seq, []).append(r.word)
    return [out.get(i, []) for i in range(len(lines))]


def test_default_tokens_edge_cases(spark):
    got = _pieces(spark, ["--a b--", "'tis", "---", "", "Café Über_x 3.5", "  \t ", "MiXeD Case"])
    assert got == [["a", "b"], ["tis"], [], [], ["caf", "ber_x", "3", "5"], [], ["mixed", "case"]]


def test_keep_empty_follows_a_regex_split(spark):
    got = _pieces(spark, ["--a b--", "'tis", "---", "", "Café Über_x 3.5", "  \t "], keep_empty=True)
    assert got == [["", "a", "b"], ["", "tis"], [], [""], ["caf", "ber_x", "3", "5"], []]


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(0, None), (1, "x")], "seq bigint, value string")
    assert [r.word for r in explode_tokens(df, "value", keep=["seq"]).collect()] == ["x"]
    assert [r.word for r in explode_tokens(df, "value", keep=["seq"], keep_empty=True).collect()] == ["x"]


def test_histogram_of_generated_lines(spark):
    """Line ``n`` holds word ``k`` for each divisor ``k`` of ``n``, so word ``k`` occurs ``60 // k`` times."""
    lines = ["; ".join(f"K{k}" for k in range(1, 61) if n % k == 0) for n in range(1, 61)]
    words = explode_tokens(literal_lines(spark, lines), "value")
    counts = {r.word: r["count"] for r in grouped_sum(words, ["word"]).collect()}
    assert counts == {f"k{k}": 60 // k for k in range(1, 61)}


def test_column_flat_map(spark):
    from pyspark.sql import functions as F

    from tidecount.operators.udf import flat_map_columns

    df = literal_lines(spark, ["a,b", "", "c"])
    got = flat_map_columns(df, lambda d: F.split(F.col("value"), ","), ["seq"], "piece").orderBy("seq", "pos").collect()
    assert [(r.seq, r.pos, r.piece) for r in got] == [(0, 0, "a"), (0, 1, "b"), (1, 0, ""), (2, 0, "c")]
