"""Windowed counts in processing and event time, without lateness.

Processing-time windows take the clock as a column (``received_at``), so a job and its tests
see the same windows. Event-time windows use the line's parsed producer time (lines without one
give no rows) or a record's event time in seconds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.timefmt import epoch_micros, floor_div
from tidecount.functions.tokens import tokens
from tidecount.operators.tokenize import explode_tokens
from tidecount.operators import windows as W
from tidecount.operators.windows import EventWindows, window_counts
from tidecount.plans.common import line_partitions, record_chunk, records_in_seconds, second_counts, timed_lines
from tidecount.plans.eventtime import PARSED_LINES_CTE, RECORD_SECONDS_CTE
from tidecount.sources.tables import read_table

_TOKENS = "regexp_extract_all(lower(value), '[A-Za-z0-9_]+')"

CLOCK_TUMBLING_COUNT_SQL = f"""
SELECT word, to_timestamp(floor(epoch_us(received_at) / 1000000)) AS window_start,
       to_timestamp(floor(epoch_us(received_at) / 1000000) + 1) AS window_end, CAST(count(*) AS BIGINT) AS count
FROM (SELECT received_at, unnest({_TOKENS}) AS word FROM text_lines) GROUP BY 1, 2, 3
"""

OFFSET_TUMBLING_COUNT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT word, to_timestamp(floor(time / 3) * 3) AS window_start, CAST(count(*) AS BIGINT) AS count
FROM (SELECT time, unnest({_TOKENS}) AS word FROM timed WHERE time IS NOT NULL) GROUP BY 1, 2
"""

SLIDING_WINDOW_COUNT_SQL = f"""
WITH {PARSED_LINES_CTE}, t AS (
  SELECT time, unnest({_TOKENS}) AS word FROM timed WHERE time IS NOT NULL
), k AS (SELECT range AS k FROM range(0, 2))
SELECT word, to_timestamp(floor(time / 1800) * 1800 - k * 1800) AS window_start, CAST(count(*) AS BIGINT) AS count
FROM t CROSS JOIN k GROUP BY 1, 2
"""

WINDOW_ALL_COUNT_SQL = f"""
WITH {PARSED_LINES_CTE}, t AS (
  SELECT time, len({_TOKENS}) AS n FROM timed WHERE time IS NOT NULL
)
SELECT to_timestamp(floor(time / 3600) * 3600) AS window_start, CAST(sum(n) AS BIGINT) AS tokens,
       CAST(count(*) AS BIGINT) AS lines
FROM t WHERE n > 0 GROUP BY 1
"""

WINDOW_REPORT_SQL = f"""
WITH {PARSED_LINES_CTE}, c AS (
  SELECT word, CAST(floor(time / 3) * 3 AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS count
  FROM (SELECT time, unnest({_TOKENS}) AS word FROM timed WHERE time IS NOT NULL) GROUP BY 1, 2
)
SELECT word, to_timestamp(s) AS window_start, count,
       'Window TimeWindow{{start=' || (s * 1000) || ', end=' || ((s + 3) * 1000) || '}} count: ' || count AS report
FROM c
"""

RECORDS_WINDOW_CTE = f"""{RECORD_SECONDS_CTE}, v AS (
  SELECT * FROM r WHERE word IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL
)"""

WINDOW_MIN_MAX_SQL = f"""
WITH {RECORDS_WINDOW_CTE}
SELECT word, to_timestamp(floor(secs / 3600) * 3600) AS window_start, min(count) AS min_count,
       max(count) AS max_count, CAST(count(*) AS BIGINT) AS records
FROM v GROUP BY 1, 2
"""

WINDOW_REDUCE_SQL = f"""
WITH {RECORDS_WINDOW_CTE}
SELECT word, to_timestamp(floor(secs / 3) * 3) AS window_start, CAST(sum(count) AS BIGINT) AS count,
       arg_min_null(time, seq) AS time, arg_min_null(dt, seq) AS dt
FROM v GROUP BY 1, 2
"""

WINDOW_FOLD_SQL = f"""
WITH {RECORDS_WINDOW_CTE}
SELECT word, to_timestamp(floor(secs / 3600) * 3600) AS window_start,
       coalesce(string_agg(',' || CAST(count AS VARCHAR), '' ORDER BY seq), '') AS folded
FROM v GROUP BY 1, 2
"""

EVENT_HOURLY_VALUE_SUM_SQL = """
SELECT event_type, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, CAST(count(*) AS BIGINT) AS events,
       sum(value) AS value_sum
FROM events GROUP BY 1, 2
"""


def _timed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    timed = timed_lines(spark, folder, "line_id", "value").filter(F.col("time").isNotNull())
    return explode_tokens(timed, "value", keep=["line_id", "time"])


def _valid_records(spark: SparkSession, folder: str) -> DataFrame:
    recs = records_in_seconds(spark, folder, "seq", "word", "count", "time", "dt")
    return recs.filter(F.col("word").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull())


def clock_tumbling_count(spark: SparkSession, folder: str, size: int = 1) -> DataFrame:
    """Per-word token counts in tumbling processing-time windows of ``size`` seconds (clock: ``received_at``)."""
    counts, windows = second_counts(spark, folder), EventWindows("second", size)
    if size == 1:  # each second is a window, already counted
        return counts.select("word", *windows.bounds("second"), "count")
    counted = window_counts(counts, ["word"], windows, "count")
    return counted.select("word", "window_start", "window_end", "count")


def offset_tumbling_count(spark: SparkSession, folder: str, size: int = 3, offset: int = 0) -> DataFrame:
    """Per-word event-time tumbling counts; windows start at ``k * size + offset`` (offset taken modulo size)."""
    toks = _timed_tokens(spark, folder)
    counted = window_counts(toks, ["word"], EventWindows("time", size, offset=offset))
    return counted.select("word", "window_start", "count")


def sliding_window_count(spark: SparkSession, folder: str, size: int = 3600, slide: int = 1800) -> DataFrame:
    """Per-word token counts in sliding event-time windows; each token falls in ``size / slide`` windows."""
    toks = _timed_tokens(spark, folder)
    counted = window_counts(toks, ["word"], EventWindows("time", size, slide))
    return counted.select("word", "window_start", "count")


def window_all_count(spark: SparkSession, folder: str, size: int = 3600) -> DataFrame:
    """Tokens and lines with tokens per event-time window over all words.

    Lines are counted before tokens are exploded (one array size per line), and the keyless
    grouping is combined in every task before the shuffle, so it never runs in one task.
    """
    timed = timed_lines(spark, folder, "value").filter(F.col("time").isNotNull())
    sized = timed.select("time", F.size(tokens("value")).alias("n")).filter(F.col("n") > 0)
    start = F.timestamp_seconds(floor_div("time", size) * size)
    return sized.groupBy(start.alias("window_start")).agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("lines")
    )


def window_report(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """Per word and event-time window: token count and ``Window TimeWindow{start=S, end=E} count: N``."""
    return W.window_report(_timed_tokens(spark, folder), ["word"], EventWindows("time", size))


def window_min_max(spark: SparkSession, folder: str, size: int = 3600) -> DataFrame:
    """Smallest and largest record count, and the number of records, per word and event-time window."""
    recs = _valid_records(spark, folder)
    return W.window_min_max(recs, ["word"], EventWindows("seconds", size), "count")


def window_reduce(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """Records of a word merged per event-time window: 64-bit count sum, ``time`` and ``dt`` of the first record."""
    recs = _valid_records(spark, folder)
    return W.window_reduce(recs, ["word"], EventWindows("seconds", size), "count", "seq", ["time", "dt"])


def window_fold(spark: SparkSession, folder: str, size: int = 3600, init: str = "") -> DataFrame:
    """Each word's records in a window folded in ``seq`` order into ``init`` + ``,count`` per record."""
    recs = _valid_records(spark, folder)
    return W.window_fold_text(
        recs, ["word"], EventWindows("seconds", size), F.col("count"), "seq", init=init, chunk=record_chunk(spark, folder)
    )


def _line_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """Window function: per word and window, lines that used the word, tokens, most per line, first line."""
    per_line = pdf.groupby(["word", "window_start", "line_id"], sort=False)["tokens"].sum().reset_index()
    out = per_line.groupby(["word", "window_start"], sort=False).agg(
        lines=("line_id", "size"),
        tokens=("tokens", "sum"),
        max_per_line=("tokens", "max"),
        first_line_id=("line_id", "min"),
    )
    return out.reset_index()


def window_apply(spark: SparkSession, folder: str, size: int = 3600) -> DataFrame:
    """A user function over all records of each word's hourly event-time window.

    Tokens are first combined per (word, window, line) with Spark's own aggregation, so the
    function sees one row per line that used the word, not one per token. It receives whole
    word windows, several at a time, and summarises them with one vectorized ``groupby``.
    """
    n = line_partitions(spark, folder)
    timed = timed_lines(spark, folder, "line_id", "value").filter(F.col("time").isNotNull()).repartition(n, "line_id")
    toks = explode_tokens(timed, "value", keep=["line_id", "time"])
    per_line = toks.groupBy("word", "line_id", "time").agg(F.count(F.lit(1)).alias("tokens"))
    schema = "word string, window_start timestamp, lines bigint, tokens bigint, max_per_line bigint, first_line_id bigint"
    return W.window_apply(per_line, ["word"], EventWindows("time", size), _line_summary, schema, n)


def event_hourly_value_sum(spark: SparkSession, folder: str, key: str = "event_type", value: str = "value") -> DataFrame:
    """Hourly tumbling counts and sums of event values per event type, ``ts`` read as UTC."""
    events = read_table(spark, folder, "events")
    micros = epoch_micros("ts", events.schema["ts"].dataType)
    start = F.timestamp_seconds(floor_div(micros, 3_600_000_000) * 3600)
    return events.groupBy(key, start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(value).alias("value_sum")
    )
