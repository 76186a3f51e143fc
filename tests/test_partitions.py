"""Longer feeds are shared out over more partitions, so that no task grows with them."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidecount.plans import archives, eventtime, windows, words
from tidecount.sinks import buckets
from tidecount.sources import tables

LINES = 120


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """A feed of one line a second, at most four lines to a partition."""
    monkeypatch.setattr(tables, "ROWS_PER_PARTITION", 4)
    start = datetime(2025, 6, 2, tzinfo=timezone.utc)
    rows = [(i, f"file:///{i % 7}", i, start + timedelta(seconds=i), f"{start + timedelta(seconds=i):%Y-%m-%dT%H:%M:%SZ}", f"w{i} w{i} the") for i in range(LINES)]
    spark.createDataFrame(rows, "line_id long, origin string, line_no long, received_at timestamp, sent_at string, value string").write.parquet(f"{tmp_path}/text_lines.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", [eventtime.daily_count_by_word_and_time, windows.clock_tumbling_count])
def test_counts_per_second(spark, feed, query):
    found = query(spark, feed)
    assert found.rdd.getNumPartitions() == LINES // 4
    assert found.count() == 2 * LINES and found.agg(F.sum("count")).first()[0] == 3 * LINES


def test_window_function(spark, feed):
    found = windows.window_apply(spark, feed)
    assert found.rdd.getNumPartitions() == LINES // 4
    assert {r.word: (r.lines, r.tokens) for r in found.collect()} == {"the": (LINES, LINES)} | {f"w{i}": (1, 2) for i in range(LINES)}


def test_longer_clock_windows(spark, feed):
    found = windows.clock_tumbling_count(spark, feed, size=60)
    assert sorted(r["count"] for r in found.where("word = 'the'").collect()) == [60, 60]


def test_word_index(spark, feed, tmp_path):
    path = str(tmp_path / "index")
    words.write_word_index(spark.read.parquet(f"{feed}/text_lines.parquet"), path)
    assert len(list((tmp_path / "index").glob("*.parquet"))) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.parquet(path).count() == LINES + 7


def test_archives(spark, feed, monkeypatch):
    monkeypatch.setattr(buckets, "BYTES_PER_TASK", 64)
    rows = spark.range(1000).select("id", F.format_string("line %05d", "id").alias("line"))
    parted, tasks = buckets.with_parts(rows, F.lit("2025/06/02/00"), F.lit(11), ["id"], 110)
    assert tasks == 172 and parted.select("_part").distinct().count() == 100
    per_second = archives.per_second_count_clock_buckets(spark, feed)
    assert per_second.count() == 2 * LINES and per_second.where("line = '(the,1)'").count() == LINES
    daily = archives.watermarked_daily_count_archives(spark, feed, console=False)
    assert daily.groupBy("target").count().orderBy("target").collect() == [(1, 2 * LINES), (2, 2 * LINES)]
