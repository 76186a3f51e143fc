"""Writing and reading archives: leftovers, literal patterns, codec levels, and where scratch data goes."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecount.functions.tokens import tokens
from tidecount.operators.windows import EventWindows, window_apply
from tidecount.scratch import checkpoint_root
from tidecount.sinks.buckets import publish
from tidecount.sources.files import read_text_lines


def test_publish_leaves_nothing_hidden_and_refuses_unknown_files(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2025-06-02 09", 0), ("b", "2025-06-02 10", 0)], "value string, _bucket string, _part int")
    staging, base = str(tmp_path / "staging"), str(tmp_path / "archive")
    rows.write.partitionBy("_bucket", "_part").text(staging)
    assert len(publish(spark, staging, base, "txt")) == 2
    left = sorted(os.path.relpath(os.path.join(d, f), base) for d, _, names in os.walk(base) for f in names)
    assert [os.path.dirname(x) for x in left] == ["2025-06-02 09", "2025-06-02 10"]
    assert sorted(os.path.dirname(r.path) for r in read_text_lines(spark, base).collect()) == ["2025-06-02 09", "2025-06-02 10"]
    rows.select("value").write.text(staging)
    with pytest.raises(ValueError, match="no place in the archive"):
        publish(spark, staging, base, "txt")


def test_clusters_need_a_shared_folder():
    def session(master):
        return SimpleNamespace(sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None), conf=SimpleNamespace(get=lambda *_: None))

    with pytest.raises(ValueError, match="all executors share"):
        checkpoint_root(session("spark://host:7077"))


def test_dotted_capital_i_stays_in_its_word(spark):
    row = spark.createDataFrame([("x_İstanbul",)], "t string").select(tokens(F.substring("t", 3, 20)).alias("w")).first()
    assert row.w == ["istanbul"]


def test_window_of_a_null_key_comes_whole(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 2 == 0, F.lit("k")).alias("word"), F.lit(5).cast("long").alias("t"))

    def sizes(part: pd.DataFrame) -> pd.DataFrame:
        found = part["word"].fillna("").value_counts()
        return pd.DataFrame({"word": list(found.index), "n": list(found)})

    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = window_apply(rows, ["word"], EventWindows("t", 60), sizes, "word string, n long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted((r.word, r.n) for r in got) == [("", 500), ("k", 500)]
