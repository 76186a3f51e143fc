"""Shared steps of the jobs: reading the feed tables, event times, tokens and dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.timefmt import floor_div, iso_event_micros, micros_to_seconds, to_seconds_by_unit
from tidecount.functions.tokens import tokens
from tidecount.operators.keyed import range_chunk, sized_broadcast
from tidecount.sources.tables import partitions_for, read_table, spread


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line feed, spread over the cluster's cores when its scan is narrow."""
    return spread(read_table(spark, folder, "text_lines"), "line_id")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document corpus, spread over the cluster's cores when its scan is narrow."""
    return spread(read_table(spark, folder, "documents"), "doc_id")


def line_chunk(spark: SparkSession, folder: str):
    """Arrival-order ranges of ``line_id``, placed from the raw table (one narrow min/max scan)."""
    return range_chunk(read_table(spark, folder, "text_lines"), "line_id")


def line_partitions(spark: SparkSession, folder: str) -> int:
    """How many partitions keep the lines, and the tokens made of them, in tasks of the same size however long the feed is."""
    return partitions_for(read_table(spark, folder, "text_lines"))


def second_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word came in each second of ``received_at``: (word, second, count).

    Hardly any two tokens of a second are the same word. So its lines are brought together before they are cut into tokens,
    in more partitions for more lines.
    """
    second = floor_div(F.unix_micros("received_at"), 1_000_000)
    feed = read_table(spark, folder, "text_lines").select(second.alias("second"), "value")
    together = feed.repartition(line_partitions(spark, folder), "second")
    return together.select("second", F.explode(tokens("value")).alias("word")).groupBy("word", "second").agg(F.count(F.lit(1)).alias("count"))


def record_chunk(spark: SparkSession, folder: str):
    """Arrival-order ranges of ``seq`` for ``timed_counts``, placed from the raw table."""
    return range_chunk(read_table(spark, folder, "timed_counts"), "seq")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive-bound records, spread over the cluster's cores when their scan is narrow."""
    return spread(read_table(spark, folder, "timed_counts"), "seq")


def timed_lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Lines with ``time``, the epoch second of their producer time, null when it does not parse."""
    df = lines(spark, folder)
    micros = iso_event_micros(F.col("sent_at"))
    return df.select(*cols, micros_to_seconds(micros).alias("time"))


def records_in_seconds(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``timed_counts`` joined to its source's time unit, with ``seconds`` (event time in epoch seconds)."""
    recs = records(spark, folder)
    sources = sized_broadcast(read_table(spark, folder, "line_sources").select("source_id", "time_unit"))
    joined = recs.join(sources, on="source_id", how="left")
    return joined.select(*cols, to_seconds_by_unit(F.col("time"), F.col("time_unit")).alias("seconds"))


def valid_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that fit the archive schema, with ``time`` in epoch seconds and ``seq`` kept for order."""
    recs = records_in_seconds(spark, folder, "seq", "word", "count", "time", "dt")
    valid = recs.filter(
        F.col("word").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull() & F.col("dt").isNotNull()
    )
    return valid.select("seq", "word", "count", F.col("seconds").alias("time"), "dt")
