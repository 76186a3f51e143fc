"""Tables that grow load by load, and the streams that keep their totals there; all rows are made up for the test."""

from __future__ import annotations

import random
import time
from datetime import date, datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import same_rows
from tidecount.plans import totals
from tidecount.sinks.versioned import VersionedTable
from tidecount.sources.files import read_bucketed
from tidecount.streaming import records

FEED = "received_at timestamp, sent_at string, value string"


def at(day, hour):
    return datetime(2025, 6, day, hour, tzinfo=timezone.utc)


def test_a_day_touches_only_its_hours(spark, tmp_path):
    rows = [(at(2, 9), "2025-06-02T09:00:00Z", "a b A"), (at(2, 23), "2025-06-02T23:00:00Z", "a"), (at(3, 0), "2025-06-02T23:59:59.9Z", "a c"), (at(3, 1), None, "lost"), (at(3, 2), "2025-06-03T02:00:00Z", None)]
    feed = spark.createDataFrame(rows, FEED)
    table = totals.hourly_totals_table(spark, str(tmp_path / "totals"))
    assert table.read().collect() == []
    assert totals.add_day(table, feed, date(2025, 6, 2))
    first = table.version()["parts"]
    assert totals.add_day(table, feed, date(2025, 6, 3))
    second = table.version()["parts"]
    assert len(first) == len(second) == 2 and len(set(first.items()) & set(second.items())) == 1
    want = {(9, "a", 2, date(2025, 6, 2)), (9, "b", 1, date(2025, 6, 2)), (23, "a", 2, date(2025, 6, 3)), (23, "c", 1, date(2025, 6, 3))}
    assert {(r.hour % 24, r.word, r["count"], r.last_load) for r in table.read().collect()} == want
    assert not totals.add_day(table, feed, date(2025, 6, 3)) and not totals.add_day(table, feed, date(2025, 6, 2))
    assert {(r.hour % 24, r.word, r["count"], r.last_load) for r in table.read().collect()} == want


def test_a_failed_load_leaves_the_last_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "part long, n long", "part")
    add = lambda x: x.groupBy("part").agg(F.sum("n").alias("n"))
    rows = spark.createDataFrame([(1, 1), (2, 5)], "part long, n long")
    assert table.apply(1, rows, add)
    with pytest.raises(Exception, match="broken on purpose"):
        table.apply(2, rows, lambda x: add(x).withColumn("n", F.when(F.col("part") == 2, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("n"))))
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 5)] and not table.applied(2)
    assert table.apply(2, rows.where("part = 2"), add) and table.applied(2)
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 10)]
    assert [r.n for r in table.read([2, 3]).collect()] == [10]


def records_of(n):
    rnd = random.Random(n)
    rows = [(i, rnd.choice(["a", "b", "A,", ""]), rnd.choice([1, 2, -3, 2**31 - 1]), 1_750_000_000 + rnd.choice([0, 1, 3600, 90_000]), rnd.choice(["x", "y"])) for i in range(n)]
    return [*rows, rows[5], rows[-1], (n, None, 1, 5, "x"), (n + 1, "a", None, 5, "x"), (n + 2, "a", 1, None, "x"), (n + 3, "a", 1, 1_750_000_000, None)]


def stream_of(spark, tmp_path, rows, cuts):
    """The records in files, one for each micro-batch, cut at these values of ``seq``."""
    schema = "seq long, word string, count int, seconds long, dt string"
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, 10**9], strict=True)):
        part = [r for r in rows if low <= r[0] < high]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{tmp_path}/feed/{i:03d}")
        time.sleep(0.02)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed/*")


def test_record_sums_survive_a_stop_at_the_worst_moment(spark, tmp_path, monkeypatch):
    rows = records_of(120)
    stream = stream_of(spark, tmp_path, rows, [40, 90])
    sums = records.record_sums_table(spark, f"{tmp_path}/sums")
    run = lambda: records.archive_record_sums(stream, f"{tmp_path}/archive", sums, f"{tmp_path}/bad", f"{tmp_path}/checkpoint", console=False)
    apply = VersionedTable.apply

    def stops(self, load, *rest):
        if load == 1:
            raise RuntimeError("stopped on purpose, after the archive was written")
        return apply(self, load, *rest)

    monkeypatch.setattr(VersionedTable, "apply", stops)
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    monkeypatch.setattr(VersionedTable, "apply", apply)
    run()
    total, first, want = {}, {}, []
    for _, word, count, seconds, dt in sorted((r for r in rows if None not in r), key=lambda r: r[0]):
        key = word, seconds
        total[key] = total.get(key, 0) + count
        want.append((datetime.fromtimestamp(seconds, timezone.utc).strftime("%Y/%m/%d/%H"), word, seconds, total[key], first.setdefault(key, dt)))
    back = read_bucketed(spark, f"{tmp_path}/archive", fmt="avro", schema=records.SUM_SCHEMA)
    assert sorted(map(tuple, back.select("bucket", "word", "time", "count", "dt").collect())) == sorted(want)
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 4


@pytest.mark.parametrize(("cuts", "size", "slide", "offset"), [([], 86_400, 43_200, 0), ([17, 18, 100], 7200, 3600, 100)])
def test_window_summaries_for_any_cut(spark, tmp_path, cuts, size, slide, offset):
    rows = records_of(120)
    table = records.window_summaries_table(spark, f"{tmp_path}/summaries")
    stream = stream_of(spark, tmp_path, rows, cuts)
    for _ in range(2):  # the second run finds nothing new
        records.summarize_windows(stream, table, f"{tmp_path}/checkpoint", size, slide, offset)
    held = {}
    for row in (r for r in rows if None not in r[1:4]):
        last = (row[3] - offset) // slide * slide + offset
        for start in range(last - size + slide, last + 1, slide):
            for word in (row[1], None):
                held.setdefault((word, start), []).append(row)
    want = [(w, datetime.fromtimestamp(s, timezone.utc).replace(tzinfo=None), len(x), sum(r[2] for r in x), min(r[2] for r in x), max(r[2] for r in x), min(x, key=lambda r: r[0])[4]) for (w, s), x in held.items()]
    got = records.read_summaries(table).toPandas()
    ok, why = same_rows(got, pd.DataFrame(want, columns=got.columns))
    assert ok, why
