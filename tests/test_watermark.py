"""Row-by-row watermark replay and late-row drops on hand-made arrivals."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidecount.operators.watermark import DAY, HOUR, is_late, replay_watermark


def test_one_key_replay_drops_both_stale_rows(spark):
    arrivals = [(0, 10), (1, 100000), (2, 20), (3, 30), (4, 90000)]
    df = spark.createDataFrame(arrivals, "seq bigint, t bigint")
    wm = replay_watermark(df, "t", "seq", HOUR, chunks=2)
    on_time = wm.filter(~is_late("t", "watermark", DAY))
    per_day = {r.day: r.n for r in on_time.groupBy(F.floor(F.col("t") / DAY).alias("day")).agg(F.count("*").alias("n")).collect()}
    assert per_day == {0: 1, 1: 2}
    marks = {r.seq: r.watermark for r in wm.collect()}
    assert marks == {0: None, 1: 10 - HOUR, 2: 100000 - HOUR, 3: 100000 - HOUR, 4: 100000 - HOUR}


def test_nulls_and_ties(spark):
    arrivals = [(0, None), (1, 5000), (1, 9000), (2, None), (3, 100)]
    df = spark.createDataFrame(arrivals, "seq bigint, t bigint")
    got = sorted((r.seq, r.t, r.watermark) for r in replay_watermark(df, "t", "seq", HOUR, chunks=3).collect())
    assert got == sorted([(0, None, None), (1, 5000, None), (1, 9000, None), (2, None, 9000 - HOUR), (3, 100, 9000 - HOUR)])


def test_late_day_implies_late_hour(spark):
    df = spark.createDataFrame([(t, w) for t in range(0, 200000, 1777) for w in (None, 0, 50000, 150000)], "t bigint, w bigint")
    rows = df.select(is_late("t", "w", HOUR).alias("h"), is_late("t", "w", DAY).alias("d")).collect()
    assert all(r.h or not r.d for r in rows)
