"""Event-time jobs: parsing producer times, stamping tokens, watermarks, lateness and daily windows.

Event time of a line is its ``sent_at`` text in strict ISO form; lines whose text does not parse
have no time. The watermark replays a stream processor's bounded out-of-order watermark row by
row: greatest event time among earlier arrivals minus one hour. A token or record is late, and
dropped, when its window ends at or before that watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.timefmt import (
    bucket_path,
    floor_div,
    iso_event_micros,
    iso_utc_from_micros,
    iso_utc_from_seconds,
    micros_to_seconds,
)
from tidecount.operators.tokenize import explode_tokens
from tidecount.operators.watermark import DAY, HOUR, is_late, replay_watermark
from tidecount.plans.common import line_chunk, line_partitions, lines, record_chunk, records_in_seconds, timed_lines

# Parsing of producer time text in DuckDB: the same strict pattern, with impossible dates and
# times rejected by a strict parse of the zero-padded fields.
PARSED_LINES_CTE = r"""
m AS (
  SELECT *, regexp_extract(sent_at,
      '^(\d{4})-(\d{2})-(\d{2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(\.(\d{1,3}))?(Z|([+-])(\d{2}):(\d{2}))$',
      ['y','mo','d','h','mi','s','f0','f','z','sg','oh','om']) AS g,
    regexp_full_match(coalesce(sent_at, ''),
      '(\d{4})-(\d{2})-(\d{2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(\.(\d{1,3}))?(Z|([+-])(\d{2}):(\d{2}))') AS ok
  FROM text_lines
), n AS (
  SELECT *, TRY_CAST(g.h AS INT) AS hh, TRY_CAST(g.mi AS INT) AS mi, TRY_CAST(g.s AS INT) AS ss,
         TRY_CAST(g.oh AS BIGINT) AS oh, TRY_CAST(g.om AS BIGINT) AS om,
         TRY_CAST(rpad(g.f, 6, '0') AS BIGINT) AS frac
  FROM m
), p AS (
  SELECT *, CASE WHEN ok AND ss < 60 AND (g.z = 'Z' OR (om < 60 AND oh * 60 + om <= 1080)) THEN
    epoch_us(try_strptime(printf('%s-%s-%s %02d:%02d:%02d', g.y, g.mo, g.d, hh, mi, ss), '%Y-%m-%d %H:%M:%S'))
    + frac
    - CASE WHEN g.z = 'Z' THEN 0 ELSE (CASE WHEN g.sg = '-' THEN -1 ELSE 1 END) * (oh * 3600 + om * 60) END * 1000000
  END AS micros
  FROM n
), timed AS (
  SELECT *, CAST(floor(micros / 1000000) AS BIGINT) AS time FROM p
)"""

PARSE_SENT_TIME_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, make_timestamp(micros) AS event_ts, time,
       strftime(make_timestamp(micros), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS dt
FROM timed
"""

STAMP_TOKEN_TIME_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word, 1 AS count, time,
       strftime(make_timestamp(time * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS dt
FROM (SELECT line_id, time, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM timed WHERE time IS NOT NULL)
"""

BATCH_WATERMARK_SQL = f"""
WITH {PARSED_LINES_CTE}, w AS (
  SELECT line_id, time,
         max(time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark
  FROM timed
)
SELECT line_id, time, watermark, time < watermark AS behind FROM w
"""

LATE_ROW_FLAGS_SQL = f"""
WITH {PARSED_LINES_CTE}, w AS (
  SELECT line_id, time,
         max(time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark
  FROM timed
)
SELECT line_id, time, watermark,
       coalesce((floor(time / 3600) + 1) * 3600 <= watermark, false) AS late_hour,
       coalesce((floor(time / 86400) + 1) * 86400 <= watermark, false) AS late_day
FROM w WHERE time IS NOT NULL
"""

LATE_ROWS_PER_WINDOW_SQL = f"""
WITH {PARSED_LINES_CTE}, w AS (
  SELECT line_id, time,
         max(time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark
  FROM timed
)
SELECT to_timestamp(floor(time / 3600) * 3600) AS window_start, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE (floor(time / 3600) + 1) * 3600 <= watermark) AS BIGINT) AS late
FROM w WHERE time IS NOT NULL GROUP BY 1
"""

ON_TIME_TOKENS_CTE = f"""{PARSED_LINES_CTE}, w AS (
  SELECT line_id, time, value,
         max(time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark
  FROM timed
), tok AS (
  SELECT line_id, time, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word
  FROM w WHERE time IS NOT NULL AND NOT coalesce((floor(time / 86400) + 1) * 86400 <= watermark, false)
)"""

DAILY_COUNT_BY_WORD_AND_TIME_SQL = f"""
WITH {ON_TIME_TOKENS_CTE}
SELECT word, time, to_timestamp(floor(time / 86400) * 86400) AS window_start, CAST(count(*) AS BIGINT) AS count
FROM tok GROUP BY word, time
"""

DAILY_WORD_COUNT_SQL = f"""
WITH {ON_TIME_TOKENS_CTE}
SELECT word, to_timestamp(floor(time / 86400) * 86400) AS window_start, CAST(count(*) AS BIGINT) AS count
FROM tok GROUP BY 1, 2
"""

SOURCE_LATENESS_SQL = f"""
WITH {PARSED_LINES_CTE}, w AS (
  SELECT source_id, time,
         max(time) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark
  FROM timed
)
SELECT source_id, to_timestamp(floor(time / 86400) * 86400) AS day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE time < watermark) AS BIGINT) AS behind,
       CAST(count(*) FILTER (WHERE time < watermark) AS DOUBLE) / count(*) AS behind_share
FROM w WHERE time IS NOT NULL GROUP BY 1, 2
"""

RECORD_SECONDS_CTE = """
r AS (
  SELECT t.*, CASE WHEN s.time_unit = 's' THEN t.time ELSE CAST(floor(t.time / 1000) AS BIGINT) END AS secs
  FROM timed_counts t LEFT JOIN line_sources s USING (source_id)
)"""

NORMALIZE_TIME_UNIT_SQL = f"""
WITH {RECORD_SECONDS_CTE}
SELECT DISTINCT seq, secs AS time_s, to_timestamp(secs) AS event_ts FROM r
"""

EVENT_BUCKET_PATH_SQL = f"""
WITH {RECORD_SECONDS_CTE}
SELECT DISTINCT seq, secs AS time_s, strftime(make_timestamp(secs * 1000000), '%Y/%m/%d/%H/') AS bucket
FROM r WHERE time IS NOT NULL
"""

DAILY_RECORD_TOTALS_LATE_DROP_SQL = f"""
WITH {RECORD_SECONDS_CTE}, v AS (
  SELECT * FROM r WHERE word IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL
), w AS (
  SELECT *, max(secs) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600 AS watermark FROM v
)
SELECT word, to_timestamp(floor(secs / 86400) * 86400) AS window_start,
       CAST(sum(count) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS records
FROM w WHERE NOT coalesce((floor(secs / 86400) + 1) * 86400 <= watermark, false)
GROUP BY 1, 2
"""


def _watermarked_lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Lines with ``time`` and the replayed one-hour ``watermark`` in ``line_id`` order."""
    timed = timed_lines(spark, folder, "line_id", *cols)
    return replay_watermark(timed, "time", "line_id", HOUR, chunk=line_chunk(spark, folder), partitions=line_partitions(spark, folder))


def parse_sent_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's producer time as an instant, epoch seconds and canonical UTC text (all null if unparsable)."""
    micros = iso_event_micros(F.col("sent_at"))
    return lines(spark, folder).select(
        "line_id",
        F.timestamp_micros(micros).alias("event_ts"),
        micros_to_seconds(micros).alias("time"),
        iso_utc_from_micros(micros).alias("dt"),
    )


def stamp_token_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each token of a line with a time as a timed record: word, count one, epoch second, UTC text."""
    timed = timed_lines(spark, folder, "line_id", "value").filter(F.col("time").isNotNull())
    toks = explode_tokens(timed, "value", keep=["line_id", "time"])
    return toks.select(
        "line_id", "pos", "word", F.lit(1).alias("count"), "time", iso_utc_from_seconds("time").alias("dt")
    )


def normalize_time_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Record event times in epoch seconds by each source's declared unit, one row per ``seq``."""
    recs = records_in_seconds(spark, folder, "seq")
    return recs.dropDuplicates(["seq"]).select(
        "seq", F.col("seconds").alias("time_s"), F.timestamp_seconds("seconds").alias("event_ts")
    )


def event_bucket_path(spark: SparkSession, folder: str, base: str = "", pattern: str = "yyyy/MM/dd/HH/") -> DataFrame:
    """Archive bucket path of every record from its own event time, one row per ``seq``."""
    recs = records_in_seconds(spark, folder, "seq", "time").filter(F.col("time").isNotNull())
    return recs.dropDuplicates(["seq"]).select(
        "seq", F.col("seconds").alias("time_s"), bucket_path("seconds", pattern, base).alias("bucket")
    )


def batch_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The one-hour watermark replayed line by line, and whether each line's time is behind it."""
    wm = _watermarked_lines(spark, folder)
    return wm.select("line_id", "time", "watermark", (F.col("time") < F.col("watermark")).alias("behind"))


def late_row_flags(spark: SparkSession, folder: str) -> DataFrame:
    """For each line with a time, whether an hourly or a daily window would drop it as late."""
    wm = _watermarked_lines(spark, folder).filter(F.col("time").isNotNull())
    return wm.select(
        "line_id", "time", "watermark",
        is_late("time", "watermark", HOUR).alias("late_hour"),
        is_late("time", "watermark", DAY).alias("late_day"),
    )


def late_rows_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly event-time window: lines with a time in it, and how many of them arrived too late."""
    wm = _watermarked_lines(spark, folder).filter(F.col("time").isNotNull())
    start = F.timestamp_seconds(floor_div("time", HOUR) * HOUR)
    return wm.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_late("time", "watermark", HOUR)).alias("late")
    )


def source_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and UTC event day: lines with a time, how many arrived behind the one-hour watermark, and the share.

    Feeds whose share is high need a longer delay (or their own watermark) before their
    windows close.
    """
    wm = _watermarked_lines(spark, folder, "source_id").filter(F.col("time").isNotNull())
    day = F.timestamp_seconds(floor_div("time", DAY) * DAY)
    behind = F.count_if(F.col("time") < F.col("watermark"))
    grouped = wm.groupBy("source_id", day.alias("day")).agg(F.count(F.lit(1)).alias("lines"), behind.alias("behind"))
    return grouped.withColumn("behind_share", F.col("behind") / F.col("lines"))


def on_time_lines(spark: SparkSession, folder: str, window: int = DAY) -> DataFrame:
    """Lines with a time whose ``window``-second event-time window was still open on arrival."""
    wm = _watermarked_lines(spark, folder, "value").filter(F.col("time").isNotNull())
    return wm.filter(~is_late("time", "watermark", window))


def on_time_tokens(spark: SparkSession, folder: str, window: int = DAY) -> DataFrame:
    """Tokens of the lines that were on time."""
    return explode_tokens(on_time_lines(spark, folder, window), "value", keep=["line_id", "time"])


def daily_count_by_word_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily window counts keyed by word and exact event second, late tokens dropped (one-hour watermark).

    Nearly every token has a key of its own. So the lines of a second are brought together before they are cut into tokens:
    they take less room than half-counted tokens, and there are more partitions for more lines.
    """
    together = on_time_lines(spark, folder).repartition(line_partitions(spark, folder), "time")
    toks = explode_tokens(together, "value", keep=["time"])
    day = F.timestamp_seconds(floor_div("time", DAY) * DAY)
    return toks.groupBy("word", "time").agg(F.count(F.lit(1)).alias("count")).select(
        "word", "time", day.alias("window_start"), "count"
    )


def daily_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word daily event-time counts with the one-hour watermark, all times of a day merged."""
    toks = on_time_tokens(spark, folder)
    day = F.timestamp_seconds(floor_div("time", DAY) * DAY)
    return toks.groupBy("word", day.alias("window_start")).agg(F.count(F.lit(1)).alias("count"))


def daily_record_totals_late_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-word sums of record counts in event time, records late for a one-hour watermark dropped.

    Arrival order is ``seq``; redelivered records count again.
    """
    recs = records_in_seconds(spark, folder, "seq", "word", "count", "time").filter(
        F.col("word").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull()
    )
    wm = replay_watermark(recs, "seconds", "seq", HOUR, chunk=record_chunk(spark, folder))
    on_time = wm.filter(~is_late("seconds", "watermark", DAY))
    day = F.timestamp_seconds(floor_div("seconds", DAY) * DAY)
    return on_time.groupBy("word", day.alias("window_start")).agg(
        F.sum(F.col("count").cast("bigint")).alias("count"), F.count(F.lit(1)).alias("records")
    )
