"""Archive sinks on hand-made records: hourly Avro buckets in arrival order, round trips, size bounds, codecs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tidecount.plans.archives import running_count_two_hourly_archives, timed_running_count_hourly_avro
from tidecount.scratch import checkpoint_root


def test_timed_running_counts_leave_only_their_archive(spark, tmp_path):
    """Sixty made-up lines: what the job writes on its way to the archive must not stay beside it."""
    lines = [(i, f"2025-06-02T1{i % 3}:00:0{i % 2}Z", "the cat and the hat") for i in range(60)]
    spark.createDataFrame(lines, "line_id bigint, sent_at string, value string").write.parquet(f"{tmp_path}/text_lines.parquet")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    rows = timed_running_count_hourly_avro(spark, str(tmp_path), console=False)
    assert [x.split("-")[:3] for x in set(os.listdir(root)) - before] == [["timed", "running", "avro"]]
    assert rows.count() == 300 and rows.where("word = 'the'").groupBy("time").agg(F.max("count")).collect()[0][1] == 20


def test_two_archives_are_all_that_running_counts_leave(spark, tmp_path):
    lines = "SELECT id AS line_id, timestamp_seconds(1748912400 + id * 600) AS received_at, 'to be or not to be' AS value FROM range(30)"
    spark.sql(lines).write.parquet(f"{tmp_path}/text_lines.parquet")
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    rows = running_count_two_hourly_archives(spark, str(tmp_path), console=False)
    assert sorted(x.rsplit("-", 1)[0] for x in set(os.listdir(root)) - before) == ["running-hourly-1", "running-hourly-2"]
    assert rows.count() == 360 and rows.where("line = '(to,60)'").count() == 2
