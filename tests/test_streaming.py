"""Streaming jobs on small replayed files: stream equals batch, per-batch totals, flush at end of input."""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import functions as F

from tidecount.operators.keyed import running_total
from tidecount.operators.tokenize import explode_tokens
from tidecount.sources.files import read_bucketed
from tidecount.streaming import jobs

SCHEMA = "line_id bigint, batch_id bigint, sent_at string, value string"

# Made-up feed: three source batches, repeated words, a line without a valid time, and a line
# whose event time is a day behind (late for a one-hour watermark).
LINES = [
    (1, 0, "2025-06-02T10:00:00Z", "the cat and the hat"),
    (2, 0, "2025-06-02T10:00:05Z", "The end"),
    (3, 1, "not a time", "the lost line"),
    (4, 1, "2025-06-03T12:00:00Z", "cat cat"),
    (5, 2, "2025-06-02T09:00:00Z", "the late cat"),
    (6, 2, "2025-06-03T12:30:00.5+00:00", "hat and end"),
]


def _replay(spark, tmp_path, groups, marker=False):
    src = str(tmp_path / "src")
    for i, batch_ids in enumerate(groups):
        part = [r for r in LINES if r[1] in batch_ids]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{src}/{i:04d}")
        time.sleep(0.05)
    if marker:
        jobs.end_marker(spark, 1748950200, spark.createDataFrame([], SCHEMA).schema).coalesce(1).write.parquet(
            f"{src}/9999"
        )
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")


def test_running_counts_equal_batch_for_any_split(spark, tmp_path):
    batch = running_total(explode_tokens(spark.createDataFrame(LINES, SCHEMA), "value", keep=["line_id"]), ["word"], ["line_id", "pos"])
    expected = sorted(tuple(r) for r in batch.select("line_id", "pos", "word", "count").collect())
    for n, groups in enumerate([[{0, 1, 2}], [{0}, {1}, {2}], [{0, 1}, {2}]]):
        stream = _replay(spark, tmp_path / f"split{n}", groups)
        counts = jobs.running_counts(jobs.line_tokens(stream, ["line_id"]), ["word"], ["line_id", "pos"])
        out = str(tmp_path / f"out{n}")
        jobs.run_available(counts.select("line_id", "pos", "word", "count").writeStream.format("parquet").option("path", out), str(tmp_path / f"ck{n}"))
        assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == expected


def test_batch_totals_per_source_batch(spark, tmp_path):
    stream = _replay(spark, tmp_path, [{0, 1}, {2}])
    totals = jobs.batch_totals(jobs.line_tokens(stream, ["batch_id"]))
    out = str(tmp_path / "out")

    def write(df, epoch):
        df.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    jobs.run_available(totals.writeStream.outputMode("update").foreachBatch(write), str(tmp_path / "ck"))
    got = {(r.batch_id, r.word): r["count"] for r in spark.read.parquet(out).collect()}
    assert got[(0, "the")] == 3 and got[(1, "the")] == 4 and got[(2, "the")] == 5
    assert got[(1, "cat")] == 3 and got[(2, "cat")] == 4 and (1, "hat") not in got


def test_daily_counts_flush_at_end_of_input(spark, tmp_path):
    stream = _replay(spark, tmp_path, [{0}, {1}, {2}], marker=True)
    out = str(tmp_path / "out")
    jobs.run_available(jobs.daily_counts(stream).writeStream.outputMode("append").format("parquet").option("path", out), str(tmp_path / "ck"))
    got = {(r.word, str(r.window_start.date())): r["count"] for r in spark.read.parquet(out).collect()}
    # Line 5 (day 2) arrives after line 4 (day 3, 12:00) moved event time past the end of day 2.
    # A row-by-row replay drops it; Spark moves the watermark between micro-batches, so it may
    # still count it. Counts lie between the on-time and the all-token counts.
    assert 3 <= got[("the", "2025-06-02")] <= 4 and 1 <= got[("cat", "2025-06-02")] <= 2
    assert got.get(("late", "2025-06-02"), 0) <= 1
    # Day 3 is emitted only thanks to the end-of-input marker.
    assert got[("cat", "2025-06-03")] == 2 and got[("hat", "2025-06-03")] == 1
    assert spark.read.parquet(out).filter(F.col("window_start") > F.lit("2025-06-05")).count() == 0


class _State:
    """Stands in for the state of one group of keys."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_counts_all_words_of_a_group():
    state, fn = _State(), jobs._running_fn(["word"], ["pos"], "count")
    first = pd.concat(fn((0,), iter([pd.DataFrame({"_group": 0, "pos": [2, 0, 1], "word": ["b", "a", "b"]})]), state))
    assert list(first.itertuples(index=False, name=None)) == [(0, "a", 1), (1, "b", 1), (2, "b", 2)]
    later = pd.concat(fn((0,), iter([pd.DataFrame({"_group": 0, "pos": [3, 4], "word": ["c", "b"]})]), state))
    assert list(later["count"]) == [1, 3]
    assert dict(zip(*state.get)) == {"a": 1, "b": 3, "c": 1}


def test_event_hour_archive_reads_a_micro_batch_once(spark, tmp_path):
    src, base = str(tmp_path / "src"), str(tmp_path / "archive")
    spark.createDataFrame([(1, "2025-06-02T01:00:00Z"), (2, "n/a"), (3, "2025-06-02T02:00:00Z")], "line_id long, sent_at string").write.parquet(src)
    read = spark.sparkContext.accumulator(0)

    def text(line_id):
        read.add(1)
        return f"line {line_id}"

    lines = spark.readStream.schema("line_id long, sent_at string").parquet(src).withColumn("value", F.udf(text, "string")("line_id"))
    jobs.archive_by_event_hour(lines, base, f"{base}.quarantine", str(tmp_path / "checkpoint"))
    assert read.value == 3
    assert read_bucketed(spark, base).count() == 2 and spark.read.parquet(f"{base}.quarantine").count() == 1
