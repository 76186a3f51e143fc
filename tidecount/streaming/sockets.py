"""Word counts live from socket reads, written to archives that a restart neither repeats nor leaves short.

A stream of reads carries ``chunk_id`` (in order of arrival), ``conn_id``, ``chunk_no``, ``received_at``, ``payload`` and ``is_last``.
A line may span reads and micro-batches: what a connection has not finished yet is kept in the stream's state. Totals and
open windows lie in versioned tables beside the archives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidecount.functions.render import pair_text
from tidecount.functions.timefmt import CLOCK_HOUR_PATTERN, HOUR_BUCKET_PATTERN, floor_div, format_utc_seconds
from tidecount.operators.keyed import running_total
from tidecount.operators.tokenize import explode_tokens
from tidecount.sinks.buckets import PART_BYTES_DEFAULT, PART_BYTES_PROCESSING_TIME, write_bucketed
from tidecount.sinks.text import print_lines
from tidecount.sinks.versioned import VersionedTable
from tidecount.streaming.jobs import run_available

#: Parts of the table of word totals.
SHARES = 32


def _finished_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines that a connection's new reads complete; the rest waits in the state."""
    held, out = [state.get[0]] if state.exists else [], []
    reads = pd.concat(list(batches), ignore_index=True).sort_values("chunk_no")
    for chunk, clock, payload, last in reads[["chunk_id", "clock", "payload", "is_last"]].itertuples(index=False):
        first, *others = payload.split("\n")
        held.append(first)
        done = []
        for piece in others:
            done.append("".join(held).removesuffix("\r"))
            held = [piece]
        if last:
            done += [text for text in ["".join(held)] if text]
            held = []
        out += [(chunk, clock, i, text) for i, text in enumerate(done)]
    rest = "".join(held)
    if rest:
        state.update((rest,))
    elif state.exists:
        state.remove()
    yield pd.DataFrame(out, columns=["chunk_id", "clock", "line", "text"])


def stream_lines(reads: DataFrame) -> DataFrame:
    """Lines of a stream of socket reads: (chunk_id, clock, line, text), with the read that completed them and its second.

    A line ends at ``\\n``, and one ``\\r`` before that is dropped. The last read of a connection also ends what is left over.
    """
    clock = floor_div(F.unix_micros("received_at"), 1_000_000)
    wanted = reads.select("conn_id", "chunk_id", "chunk_no", clock.alias("clock"), F.coalesce("payload", F.lit("")).alias("payload"), "is_last")
    schema = "chunk_id long, clock long, line int, text string"
    return wanted.groupBy("conn_id").applyInPandasWithState(_finished_lines, schema, "rest string", "append", GroupStateTimeout.NoTimeout)


def word_totals_table(spark: SparkSession, base: str) -> VersionedTable:
    """The total of each word so far."""
    return VersionedTable(spark, base, "word string, total long, share long", "share")


def archive_running_counts(reads: DataFrame, archives: Sequence[str], totals: VersionedTable, checkpoint: str, max_bytes: int = PART_BYTES_PROCESSING_TIME, console: bool = True) -> StreamingQuery:
    """Write ``(word,n)`` for each token, n being the word's count so far, to hourly text buckets of every archive.

    Counts of a micro-batch are computed once, for the console and all archives. A bucket is the hour of the read that completed
    the line. The totals are updated last, so a micro-batch that runs again replaces its own files or finds itself done.
    """

    def add(lines: DataFrame, number: int) -> None:
        if totals.applied(number):
            return
        tokens = explode_tokens(lines, "text", keep=["chunk_id", "clock", "line"]).persist()
        if not tokens.isEmpty():
            own = running_total(tokens, ["word"], ["chunk_id", "line", "pos"]).join(totals.read().select("word", "total"), "word", "left")
            counted = own.withColumn("count", F.col("count") + F.coalesce("total", F.lit(0)))
            rows = counted.select("chunk_id", "line", "pos", "clock", pair_text("word", "count").alias("text")).persist()
            if console:
                print_lines(rows, "text")
            for archive in archives:
                write_bucketed(rows, archive, format_utc_seconds("clock", HOUR_BUCKET_PATTERN), ["text"], ["chunk_id", "line", "pos"], max_bytes=max_bytes, batch_id=number)
            rows.unpersist()
        share = F.pmod(F.xxhash64("word"), F.lit(SHARES))
        totals.apply(number, tokens.groupBy("word").agg(F.count("*").alias("total")).withColumn("share", share), lambda x: x.groupBy("word", "share").agg(F.sum("total").alias("total")))
        tokens.unpersist()

    return run_available(stream_lines(reads).writeStream.foreachBatch(add), checkpoint)


def open_seconds_table(spark: SparkSession, base: str) -> VersionedTable:
    """Counts of the seconds that may still get tokens; each version replaces the one before."""
    return VersionedTable(spark, base, "word string, second long, count long, part long", "part")


def archive_second_counts(reads: DataFrame, archive: str, pending: VersionedTable, checkpoint: str, end: bool = False, max_bytes: int = PART_BYTES_DEFAULT) -> StreamingQuery:
    """Write ``(word,n)`` for each word and second of the clock to hourly text buckets, over all connections.

    The clock is the time of the read that completes a line. A second is written once a line of a later second has come, so it never stands
    on two lines; ``end`` says that no more input follows, and writes what is still open.
    """

    def write(rows: DataFrame, number: int) -> None:
        if not rows.isEmpty():
            write_bucketed(rows.withColumn("text", pair_text("word", "count")), archive, format_utc_seconds("second", CLOCK_HOUR_PATTERN), ["text"], ["second", "word"], max_bytes=max_bytes, batch_id=number)

    def add(lines: DataFrame, number: int) -> None:
        if pending.applied(number):
            return
        new = explode_tokens(lines, "text", keep=["clock"]).groupBy("word", F.col("clock").alias("second")).agg(F.count("*").alias("count"))
        counts = pending.read().select("word", "second", "count").unionByName(new).groupBy("word", "second").agg(F.sum("count").alias("count")).persist()
        latest = counts.agg(F.max("second")).first()[0]
        write(counts.where(F.col("second") < latest), number)
        still = counts.where(F.col("second") == latest).withColumn("part", F.lit(number).cast("long"))
        pending.replace(number, still)
        counts.unpersist()

    query = run_available(stream_lines(reads).writeStream.foreachBatch(add), checkpoint)
    if end and (last := pending.version()["load"]) is not None:
        rows = pending.read()
        write(rows, last + 1)
        pending.replace(last + 1, rows.where("false"))
    return query
