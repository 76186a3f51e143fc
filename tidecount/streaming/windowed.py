"""Watermarked event-time windows over keys that hardly ever repeat, such as words by the second.

Counts of such keys are as many as the tokens themselves, so nothing is gained by keeping them up to date. Lines wait in the
folder of their window instead, and are counted once, when the watermark closes it. All of it lies under one folder and
outlives a stop: ``waiting`` (lines by window), ``seen`` (the latest event time) and ``closed`` (the counts, one folder for
each watermark that closed windows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecount.functions.timefmt import floor_div
from tidecount.functions.tokens import tokens
from tidecount.sinks.buckets import write_once
from tidecount.sinks.versioned import VersionedTable
from tidecount.sources.files import hadoop_path
from tidecount.sources.tables import partitions_for
from tidecount.streaming.jobs import run_available, with_event_time

_COUNTS = "word string, time long, count long"
_WAITING = "time long, value string, batch long, end long"


def _closed(spark: SparkSession, base: str) -> list[int]:
    """The watermarks that have closed windows."""
    path, files = hadoop_path(spark, f"{base}/closed")
    found = [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else []
    return [int(x.removeprefix("upto=")) for x in found if x.startswith("upto=")]


def archive_closed_windows(lines: DataFrame, base: str, checkpoint: str, delay: int = 3600, size: int = 86_400) -> StreamingQuery:
    """Count the tokens of each word and second, and archive the counts of a window of ``size`` seconds when it closes.

    A window closes once the latest event time of earlier micro-batches lies ``delay`` seconds past its end; lines that come
    later are dropped. A micro-batch that runs again after a stop finds what it has written, so no count is archived twice.
    Lines of closed windows stay in their folders.
    """
    spark = lines.sparkSession
    seen = VersionedTable(spark, f"{base}/seen", "latest long, part int", "part")

    def still_open(rows: DataFrame) -> DataFrame:
        upto = max(_closed(spark, base), default=None)
        return rows if upto is None else rows.where(F.col("end") > upto)

    def close() -> None:
        latest = seen.read().first()
        if latest is None or latest.latest - delay in _closed(spark, base):
            return
        upto = latest.latest - delay
        due = still_open(spark.read.schema(_WAITING).parquet(f"{base}/waiting")).where(F.col("end") <= upto)
        # The lines of a second are brought together before they are cut into many more tokens.
        together = due.select("time", "value").repartition(partitions_for(due), "time")
        counts = together.select("time", F.explode(tokens("value")).alias("word")).groupBy("word", "time").agg(F.count("*").alias("count"))
        write_once(counts, f"{base}/closed", f"upto={upto}")

    def add(batch: DataFrame, number: int) -> None:
        if seen.applied(number):
            return
        write_once(still_open(batch), f"{base}/waiting", f"batch={number}", "end")
        close()
        newest = spark.read.schema("time long").parquet(f"{base}/waiting/batch={number}").select(F.col("time").alias("latest"))
        latest = seen.read().select("latest").unionByName(newest).agg(F.max("latest").alias("latest")).where("latest IS NOT NULL")
        seen.replace(number, latest.withColumn("part", F.lit(0)))

    timed = with_event_time(lines).where("time IS NOT NULL").select("time", "value", (floor_div("time", size) * size + size).alias("end"))
    query = run_available(timed.writeStream.foreachBatch(add), checkpoint)
    close()
    return query


def read_closed_windows(spark: SparkSession, base: str) -> DataFrame:
    """The archived counts: (word, time, count)."""
    folders = [f"{base}/closed/upto={x}" for x in _closed(spark, base)]
    return spark.read.schema(_COUNTS).parquet(*folders) if folders else spark.createDataFrame([], _COUNTS)
