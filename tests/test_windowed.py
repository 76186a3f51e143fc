"""Counts of words by the second, archived when their day closes: across a stop, and for lines that come too late."""

from tidecount.streaming.windowed import archive_closed_windows, read_closed_windows

SCHEMA = "line_id long, sent_at string, value string"


def test_closed_days_are_counted_once(spark, tmp_path):
    src, base, checkpoint = (str(tmp_path / name) for name in ("src", "base", "checkpoint"))

    def arrive(*rows):
        """Lines made up for the test come in a micro-batch of their own, in a run of their own."""
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        archive_closed_windows(spark.readStream.schema(SCHEMA).parquet(src), base, checkpoint)
        return sorted(tuple(x) for x in read_closed_windows(spark, base).collect())

    day = 86_400 * 19_000  # 2022-01-08
    assert arrive((1, "2022-01-08T10:00:00Z", "a b a"), (2, None, "a"), (3, "2022-01-08T23:59:59Z", "b")) == []
    # The first day stays open until the latest time is an hour past its end.
    assert arrive((4, "2022-01-09T00:30:00Z", "c"), (5, "2022-01-08T10:00:00.5Z", "A")) == []
    first = [("a", day + 36_000, 3), ("b", day + 36_000, 1), ("b", day + 86_399, 1)]
    assert arrive((6, "2022-01-09T01:00:00Z", "")) == first
    # Now it is closed: its late line is dropped, while that of the open day counts.
    late = arrive((7, "2022-01-08T10:00:00Z", "a"), (8, "2022-01-09T00:30:00Z", "c c"), (9, "2022-01-12T00:00:00Z", "d"))
    assert late == sorted([*first, ("c", day + 86_400 + 1_800, 3)])
