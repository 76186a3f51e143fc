"""Hourly word totals: kept up to date load by load, and compared from hour to hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecount.functions.timefmt import floor_div, iso_event_micros, micros_to_seconds
from tidecount.functions.tokens import tokens
from tidecount.plans import eventtime
from tidecount.plans.common import lines
from tidecount.scratch import fresh_path
from tidecount.sinks.versioned import VersionedTable

HOURLY_TOTALS = "hour long, word string, count long, last_load date"

INCREMENTAL_HOURLY_TOTALS_SQL = f"""
WITH {eventtime.PARSED_LINES_CTE}, tok AS (
  SELECT to_timestamp(floor(t.time / 3600) * 3600) AS hour_start, CAST(l.received_at AS DATE) AS load,
         unnest(regexp_extract_all(lower(l.value), '[A-Za-z0-9_]+')) AS word
  FROM timed t JOIN text_lines l USING (line_id) WHERE t.time IS NOT NULL
)
SELECT hour_start, word, CAST(count(*) AS BIGINT) AS count, max(max(load)) OVER (PARTITION BY hour_start) AS last_load
FROM tok GROUP BY 1, 2
"""

TRENDING_WORDS_SQL = """
WITH tok AS (
  SELECT date_trunc('hour', received_at) AS hour_start, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM text_lines
), c AS (SELECT hour_start, word, count(*) AS count FROM tok GROUP BY 1, 2), g AS (
  SELECT c.hour_start, c.word, c.count, coalesce(p.count, 0) AS previous, (c.count + 1) / (coalesce(p.count, 0) + 1) AS growth
  FROM c LEFT JOIN c p ON p.word = c.word AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, count DESC, word) AS INTEGER) AS rank, word, count, previous, growth
FROM g QUALIFY rank <= 10
"""


def hourly_totals_table(spark: SparkSession, base: str) -> VersionedTable:
    """Totals per word and hour of event time, in one part for each hour."""
    return VersionedTable(spark, base, HOURLY_TOTALS, "hour")


def add_day(table: VersionedTable, feed: DataFrame, day: date) -> bool:
    """Add the tokens of the lines received on ``day`` (UTC); only the hours of their event times are written anew.

    Days are added in their order. A day that was added before changes nothing, and the result is then False. Lines without
    a valid event time have no hour.
    """
    begin = F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86400))
    received = feed.where((F.col("received_at") >= begin) & (F.col("received_at") < begin + F.expr("INTERVAL 24 HOURS")))
    hour = floor_div(micros_to_seconds(iso_event_micros(F.col("sent_at"))), 3600)
    words = received.select(hour.alias("hour"), F.explode(tokens("value")).alias("word")).where("hour IS NOT NULL")
    counted = words.groupBy("hour", "word").agg(F.count("*").alias("count")).withColumn("last_load", F.lit(day))
    return table.apply(day.toordinal(), counted, lambda rows: rows.groupBy("hour", "word").agg(F.sum("count").alias("count")).withColumn("last_load", F.lit(day)))


def incremental_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals per hour after each day's lines have been added in turn: (hour_start, word, count, last_load)."""
    feed = lines(spark, folder)
    table = hourly_totals_table(spark, fresh_path(spark, "hourly-totals"))
    days = feed.select(floor_div(F.unix_micros("received_at"), 86_400_000_000).alias("day")).distinct().collect()
    for (day,) in sorted(days):
        add_day(table, feed, date(1970, 1, 1) + timedelta(days=day))
    return table.read().select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "word", "count", "last_load")


def trending_words(spark: SparkSession, folder: str, k: int = 10, shares: int = 64) -> DataFrame:
    """The ``k`` words of each hour that grew most against the hour before: (hour_start, rank, word, count, previous, growth).

    The words of an hour are dealt into ``shares``; each keeps its ``k`` best, and only these are ranked together.
    """
    hour = floor_div(F.unix_micros("received_at"), 3_600_000_000)
    counted = lines(spark, folder).select(hour.alias("hour"), F.explode(tokens("value")).alias("word")).groupBy("hour", "word").agg(F.count("*").alias("n"))
    now_and_next = F.explode(F.array(*(F.struct((F.col("hour") + i).alias("hour"), (F.col("n") * (1 - i)).alias("count"), (F.col("n") * i).alias("previous")) for i in (0, 1))))
    both = counted.select("word", now_and_next.alias("x")).select("word", "x.*").groupBy("hour", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    grown = both.where("count > 0").withColumn("growth", (F.col("count") + 1) / (F.col("previous") + 1)).withColumn("share", F.pmod(F.xxhash64("word"), F.lit(shares)))
    order = [F.desc("growth"), F.desc("count"), F.col("word")]
    best = grown.withColumn("rank", F.row_number().over(Window.partitionBy("hour", "share").orderBy(*order))).where(F.col("rank") <= k)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("hour").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "word", "count", "previous", "growth")
