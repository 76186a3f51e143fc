"""Repair of quarantined records: those that lack one of their two times get it from the other and join the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.timefmt import HOUR_BUCKET_PATTERN, floor_div, format_utc_seconds, iso_event_micros, iso_utc_from_seconds, micros_to_seconds
from tidecount.plans.archives import ARCHIVE_COLUMNS, avro_record_bytes, write_event_hour_archive
from tidecount.scratch import fresh_path
from tidecount.sinks.avro import avro_options
from tidecount.sinks.buckets import write_bucketed
from tidecount.sinks.versioned import VersionedTable

REPAIR_QUARANTINED_RECORDS_SQL = r"""
WITH r AS (
  SELECT t.*, CASE WHEN s.time_unit = 's' THEN t.time ELSE CAST(floor(t.time / 1000) AS BIGINT) END AS secs,
         regexp_full_match(coalesce(dt, ''), '\d{4}-\d{2}-\d{2}T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})') AS ok,
         regexp_extract(dt, '^(.*?)(\.\d+)?(Z|[+-]\d{2}:\d{2})$', ['wall', 'fraction', 'zone']) AS g
  FROM timed_counts t LEFT JOIN line_sources s USING (source_id)
  WHERE word IS NULL OR count IS NULL OR time IS NULL OR dt IS NULL
), p AS (
  SELECT seq, word, count, coalesce(secs, CASE WHEN ok THEN CAST(epoch(try_strptime(g.wall, '%Y-%m-%dT%-H:%-M:%-S')) AS BIGINT)
           - CASE WHEN g.zone = 'Z' THEN 0 ELSE CAST(g.zone[1:3] AS INT) * 3600 + CAST(g.zone[1] || g.zone[5:6] AS INT) * 60 END END) AS time, dt
  FROM r
), f AS (SELECT *, coalesce(dt, strftime(make_timestamp(time * 1000000), '%Y-%m-%dT%H:%M:%S.000Z')) AS whole FROM p)
SELECT seq, word, count, CASE WHEN done THEN strftime(make_timestamp(time * 1000000), '%Y/%m/%d/%H') END AS bucket,
       CASE WHEN done THEN time END AS time, CASE WHEN done THEN whole END AS dt
FROM (SELECT *, word IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL AND whole IS NOT NULL AS done FROM f)
"""


def quarantine_table(spark: SparkSession, base: str) -> VersionedTable:
    """Quarantined records as they were stored, with their event time in seconds."""
    return VersionedTable(spark, base, "seq long, word string, count int, seconds long, dt string, part long", "part")


def quarantined(rows: DataFrame) -> DataFrame:
    """Records (seq, word, count, seconds, dt) as rows of the quarantine, in parts of a million."""
    return rows.select("seq", "word", "count", "seconds", "dt", floor_div("seq", 1_000_000).alias("part"))


def with_repairs(rows: DataFrame) -> DataFrame:
    """Add ``bucket``, ``time`` and ``whole_dt``: null in all three if the record can't be completed.

    Missing seconds are read from ``dt``, if that is a valid time; a missing ``dt`` is written from the seconds.
    """
    time = F.coalesce("seconds", micros_to_seconds(iso_event_micros(F.col("dt"))))
    timed = rows.withColumn("time", time).withColumn("whole_dt", F.coalesce("dt", iso_utc_from_seconds("time")))
    complete = F.col("word").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull()
    timed = timed.withColumn("bucket", F.when(complete, format_utc_seconds("time", HOUR_BUCKET_PATTERN)))
    return timed.withColumns({x: F.when(F.col("bucket").isNotNull(), F.col(x)) for x in ("time", "whole_dt")})


def repair(quarantine: VersionedTable, archive: str) -> int:
    """Move the records that can be completed from the quarantine to the hourly archive; return how many there were.

    They come as further files of their buckets, named by the run. They leave the quarantine only after that: a run
    that was cut short is repeated with the same names, and one after that finds nothing to repair.
    """
    run = (quarantine.version()["load"] or 0) + 1
    rows = with_repairs(quarantine.read())
    ready = rows.where("bucket IS NOT NULL").select("seq", "word", "count", "time", F.col("whole_dt").alias("dt")).persist()
    found = ready.count()
    if found:
        write_bucketed(ready, archive, format_utc_seconds("time", HOUR_BUCKET_PATTERN), ARCHIVE_COLUMNS, ["seq"], "avro", row_bytes=avro_record_bytes(), options=avro_options(), batch_id=run)
        quarantine.replace(run, quarantined(rows.where("bucket IS NULL")))
    ready.unpersist()
    return found


def repair_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all records, repair the quarantined ones, and return what became of each: (seq, word, count, bucket, time, dt)."""
    archive = write_event_hour_archive(spark, folder, fresh_path(spark, "repaired-archive"))
    held = quarantined(spark.read.parquet(f"{archive}.quarantine").withColumnRenamed("time_s", "seconds"))
    quarantine = quarantine_table(spark, fresh_path(spark, "quarantine"))
    quarantine.replace(0, held)
    before = with_repairs(quarantine.read())
    repair(quarantine, archive)
    return before.select("seq", "word", "count", "bucket", "time", F.col("whole_dt").alias("dt"))
