"""Sessions in which a word is in use, kept up to date from live lines that may come in any order.

The table holds sessions cut at midnight, one part for each day, so that a late line rewrites its own day only; readers join
them again. A session of any word has at most one row for each ``gap`` of a day, however often the word occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecount.functions.timefmt import floor_div
from tidecount.operators.tokenize import explode_tokens
from tidecount.sinks.versioned import VersionedTable
from tidecount.streaming.jobs import run_available, with_event_time


def sessions_table(spark: SparkSession, base: str) -> VersionedTable:
    """First and last second and number of tokens of each word's sessions, cut at midnight (UTC)."""
    return VersionedTable(spark, base, "word string, first long, last long, count long, day long", "day")


def join_sessions(rows: DataFrame, gap: int, *keys: str) -> DataFrame:
    """Make one session of all those with equal ``keys`` that lie at most ``gap`` seconds apart."""
    by = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(by.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") - before <= gap, 0).otherwise(1)
    numbered = rows.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(by.rowsBetween(Window.unboundedPreceding, 0)))
    ends = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("count").alias("count")]
    return numbered.groupBy(*keys, "_session").agg(*ends).drop("_session")


def track_sessions(lines: DataFrame, table: VersionedTable, checkpoint: str, gap: int = 3600) -> StreamingQuery:
    """Add the tokens of every line with a valid ``sent_at`` to the sessions of their words.

    A session goes on as long as each token comes at most ``gap`` seconds after the one before. Sessions can be read after
    every micro-batch; ``gap`` must stay the same for a table.
    """
    timed = explode_tokens(with_event_time(lines).where("time IS NOT NULL"), "value", keep=["time"])

    def add(batch: DataFrame, number: int) -> None:
        # Tokens of one slot are less than ``gap`` apart: they are counted before anything is ordered.
        slots = batch.groupBy("word", floor_div("time", 86_400).alias("day"), floor_div("time", max(gap, 1)).alias("slot"))
        rows = slots.agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("count")).drop("slot")
        table.apply(number, rows, lambda x: join_sessions(x, gap, "word", "day"))

    return run_available(timed.writeStream.foreachBatch(add), checkpoint)


def read_sessions(table: VersionedTable, gap: int = 3600) -> DataFrame:
    """The sessions as they stand: (word, session_start, session_end, count)."""
    whole = join_sessions(table.read().drop("day"), gap, "word")
    return whole.select("word", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end"), "count")
