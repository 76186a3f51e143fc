"""Folds whose result depends on the order of the records, over a stream that delivers them out of order.

Records carry ``seq`` (their original order), ``word``, ``count`` and ``seconds`` (event time). A record waits until no earlier
one can come any more, and is then folded. Waiting records and folds lie in two tables that outlive a stop: a micro-batch
that Spark runs again is known by its number. The folds are stored first, so both tables always belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecount.functions.timefmt import floor_div
from tidecount.operators.windows import EventWindows, window_fold_text
from tidecount.sinks.versioned import VersionedTable
from tidecount.streaming.jobs import run_available

#: ``seq`` of the marker that ends a stream: later than any record.
LAST_SEQ = 1 << 62


def folds_table(spark: SparkSession, base: str) -> VersionedTable:
    """Folded text per word and window, in one part for each hour of window starts."""
    return VersionedTable(spark, base, "word string, start long, upto long, text string, hour long", "hour")


def waiting_table(spark: SparkSession, base: str) -> VersionedTable:
    """Records that an earlier one may still precede."""
    return VersionedTable(spark, base, "seq long, word string, count int, seconds long, part int", "part")


def end_of_records(spark: SparkSession, schema) -> DataFrame:
    """One marker row that ends a bounded stream: all waiting records are folded, the marker itself is not."""
    return spark.createDataFrame([{x.name: LAST_SEQ if x.name == "seq" else None for x in schema.fields}], schema)


def fold_windows(stream: DataFrame, folds: VersionedTable, waiting: VersionedTable, checkpoint: str, size: int = 3600, delay: int = 3000) -> StreamingQuery:
    """Append ``,`` and its count for every record of a word's window of ``size`` seconds, in the order of ``seq``.

    ``delay`` is the most by which a ``seq`` may lie below the greatest delivered before it. Records without a word, count or
    time are not folded. Windows never close: a record counts however old its window is.
    """

    def add(batch: DataFrame, number: int) -> None:
        if waiting.applied(number):
            return
        held = waiting.read().drop("part").unionByName(batch.select("seq", "word", "count", "seconds")).persist()
        newest = held.agg(F.max("seq")).first()[0] or 0
        whole = held.where("word IS NOT NULL AND count IS NOT NULL AND seconds IS NOT NULL")
        ready = F.col("seq") <= newest - delay
        text = window_fold_text(whole.where(ready), ["word"], EventWindows("seconds", size), F.col("count"), "seq")
        start = F.unix_seconds("window_start")
        pieces = text.select("word", start.alias("start"), F.lit(number).cast("long").alias("upto"), F.col("folded").alias("text"), floor_div(start, 3600).alias("hour"))
        folds.apply(number, pieces, _appended)
        waiting.replace(number, whole.where(~ready).withColumn("part", F.lit(0)))
        held.unpersist()

    return run_available(stream.writeStream.foreachBatch(add), checkpoint)


def _appended(pieces: DataFrame) -> DataFrame:
    """One text per word and window, of the pieces in the order they were folded."""
    parts = F.array_sort(F.collect_list(F.struct("upto", "text")))
    joined = F.concat_ws("", F.transform("parts", lambda x: x["text"]))
    return pieces.groupBy("word", "start", "hour").agg(parts.alias("parts"), F.max("upto").alias("upto")).select("word", "start", "upto", joined.alias("text"), "hour")


def read_folds(folds: VersionedTable, init: str = "") -> DataFrame:
    """The folds as they stand, each begun with ``init``: (word, window_start, folded)."""
    return folds.read().select("word", F.timestamp_seconds("start").alias("window_start"), F.concat(F.lit(init), "text").alias("folded"))
