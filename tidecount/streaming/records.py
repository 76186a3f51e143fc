"""Streams of count records that add up over time, with totals that outlive a stop.

Records carry ``seq``, ``word``, ``count``, ``seconds`` (event time) and ``dt``. Totals lie in a :class:`VersionedTable`: each
micro-batch merges its own sums into the hours or days it touches. A micro-batch that Spark runs again after a stop is
known by its number, so nothing counts twice, and nobody has to hold the totals of all keys at once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecount.functions.render import tuple_text
from tidecount.functions.timefmt import HOUR_BUCKET_PATTERN, floor_div, format_utc_seconds
from tidecount.operators.keyed import running_total
from tidecount.operators.validate import split_valid
from tidecount.sinks.avro import avro_options
from tidecount.sinks.buckets import PART_BYTES_DEFAULT, write_bucketed, write_once
from tidecount.sinks.text import print_lines
from tidecount.sinks.versioned import VersionedTable
from tidecount.streaming.jobs import run_available

#: Archive record of a running sum: like the archive's count record, with a 64-bit count.
SUM_SCHEMA = json.dumps(
    {"type": "record", "name": "TimedWordSum", "namespace": "tidecount.archive", "fields": [{"name": n, "type": t} for n, t in (("word", "string"), ("count", "long"), ("time", "long"), ("dt", "string"))]}
)


def record_sums_table(spark: SparkSession, base: str) -> VersionedTable:
    """Sums per word and second, with the key's first record, in one part for each hour."""
    return VersionedTable(spark, base, "word string, time long, total long, first struct<seq: long, dt: string>, hour long", "hour")


def archive_record_sums(stream: DataFrame, archive: str, sums: VersionedTable, quarantine: str, checkpoint: str, max_bytes: int = PART_BYTES_DEFAULT, console: bool = True) -> StreamingQuery:
    """Archive every record with the running sum of its word and second, in hourly Avro buckets of its event time.

    ``dt`` is that of the key's first record. Records with a null field go unchanged to ``quarantine``. Records arrive in
    the order of ``seq``. The archive of a micro-batch is complete before its sums are, and its files carry its number: if it
    runs again, it either finds its own files or finds itself done.
    """

    def add(batch: DataFrame, number: int) -> None:
        if sums.applied(number):
            return
        batch = batch.persist()
        good, bad = split_valid(batch, ["word", "count", "seconds", "dt"])
        write_once(bad.drop("seconds"), quarantine, f"batch={number}")
        good = good.select("seq", "word", "count", F.col("seconds").alias("time"), "dt", floor_div("seconds", 3600).alias("hour"))
        if not good.isEmpty():
            hours = [row.hour for row in good.select("hour").distinct().collect()]
            before = sums.read(hours).select("word", "time", "total", F.col("first.dt").alias("first_dt"))
            own = running_total(good, ["word", "time"], ["seq"], value="count", out="sum", carry=["dt"]).join(before, ["word", "time"], "left")
            rows = own.select("seq", "word", (F.col("sum") + F.coalesce("total", F.lit(0))).alias("count"), "time", F.coalesce("first_dt", "dt").alias("dt")).persist()
            if console:
                print_lines(rows, tuple_text("WordCountWithTime", "word", "count", "time", "dt"))
            size = F.octet_length("word") + F.octet_length("dt") + 30
            write_bucketed(rows, archive, format_utc_seconds("time", HOUR_BUCKET_PATTERN), ["word", "count", "time", "dt"], ["seq"], "avro", max_bytes, size, avro_options(schema=SUM_SCHEMA), batch_id=number)
            rows.unpersist()
        added = good.groupBy("word", "time", "hour").agg(F.sum(F.col("count").cast("long")).alias("total"), F.min(F.struct("seq", "dt")).alias("first"))
        sums.apply(number, added, lambda x: x.groupBy("word", "time", "hour").agg(F.sum("total").alias("total"), F.min("first").alias("first")))
        batch.unpersist()

    return run_available(stream.writeStream.foreachBatch(add), checkpoint)


def window_summaries_table(spark: SparkSession, base: str) -> VersionedTable:
    """Summaries per word and window, and per window under a null word, in one part for each day of window starts."""
    schema = "word string, start long, records long, count long, min_count int, max_count int, first struct<seq: long, dt: string>, day long"
    return VersionedTable(spark, base, schema, "day")


def _merged(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Summaries of the same keys put together."""
    sums = [F.sum(x).alias(x) for x in ("records", "count")]
    return rows.groupBy(*keys).agg(*sums, F.min("min_count").alias("min_count"), F.max("max_count").alias("max_count"), F.min("first").alias("first"))


def summarize_windows(stream: DataFrame, table: VersionedTable, checkpoint: str, size: int = 86_400, slide: int = 43_200, offset: int = 0) -> StreamingQuery:
    """Keep summaries of sliding event-time windows (in seconds) up to date: they can be read after every micro-batch.

    A record corrects the windows that hold its time, however late it comes; records without a word, count or time take no
    part. Records are summarized once for each slide, and these summaries are then copied to the windows that cover them.
    """
    if size < slide or size % slide:
        raise ValueError("slide must divide size")

    def add(batch: DataFrame, number: int) -> None:
        held = batch.where("word IS NOT NULL AND count IS NOT NULL AND seconds IS NOT NULL")
        step = floor_div(F.col("seconds") - offset, slide) * slide + offset
        one = held.select("word", step.alias("start"), F.lit(1).alias("records"), F.col("count").cast("long").alias("count"), F.col("count").alias("min_count"), F.col("count").alias("max_count"), F.struct("seq", "dt").alias("first"))
        steps = _merged(one, "word", "start")
        starts = F.explode(F.sequence(F.col("start") - (size - slide), F.col("start"), F.lit(slide).cast("long")))
        words = _merged(steps.withColumn("start", starts), "word", "start")
        overall = _merged(words, "start").withColumn("word", F.lit(None).cast("string"))
        table.apply(number, words.unionByName(overall).withColumn("day", floor_div("start", 86_400)), lambda x: _merged(x, "word", "start", "day"))

    return run_available(stream.writeStream.foreachBatch(add), checkpoint)


def read_summaries(table: VersionedTable) -> DataFrame:
    """The summaries as they stand: (word, window_start, records, count, min_count, max_count, first_dt)."""
    return table.read().select("word", F.timestamp_seconds("start").alias("window_start"), "records", "count", "min_count", "max_count", F.col("first.dt").alias("first_dt"))
