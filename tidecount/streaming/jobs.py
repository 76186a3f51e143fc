"""Structured Streaming forms of the counting and archiving jobs.

Every function takes a streaming DataFrame of lines (any source: files, a message queue, a
socket) with ``line_id``, ``batch_id``, ``sent_at`` and ``value`` and returns either a
streaming DataFrame or a started query. State lives in Spark's state store and survives
restarts through the query's checkpoint.

* Running counts emit one row per token, not one per key: ``applyInPandasWithState`` keeps the
  totals of a group of words and numbers each word's tokens of a micro-batch in arrival order.
* Per-batch totals number the ``batch_id`` values inside a micro-batch, so the result does not
  depend on how many source batches a micro-batch takes.
* Watermarked daily windows use Spark's own aggregation in append mode; end of input is
  signalled by a marker line whose event time lies beyond every real window plus the delay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidecount.functions.render import json_text
from tidecount.functions.timefmt import HOUR_BUCKET_PATTERN, format_utc_seconds, iso_event_micros, micros_to_seconds
from tidecount.operators.tokenize import explode_tokens
from tidecount.sinks.buckets import PART_BYTES_DEFAULT, write_bucketed, write_once

# Seconds past the last event time at which an end-of-input marker closes every window.
MARKER_MARGIN = 10 * 86400

# Keys of a running count are dealt to so many groups. A micro-batch costs one Python call for each group, however many
# different words it has.
KEY_GROUPS = 256


def with_event_time(lines: DataFrame) -> DataFrame:
    """Add ``time`` (epoch seconds of ``sent_at``, null when it does not parse) and ``event_ts``."""
    micros = iso_event_micros(F.col("sent_at"))
    return lines.withColumn("time", micros_to_seconds(micros)).withColumn(
        "event_ts", F.timestamp_seconds(micros_to_seconds(micros))
    )


def with_ingestion_time(df: DataFrame, out: str = "ingested_at") -> DataFrame:
    """Stamp rows with the time Spark took them in (one timestamp per micro-batch or batch job).

    The third choice of time beside processing time (a clock column such as ``received_at``)
    and event time (parsed from the record itself).
    """
    return df.withColumn(out, F.current_timestamp())


def end_marker(spark: SparkSession, last_time: int, schema) -> DataFrame:
    """One marker line that ends a bounded stream: empty text, event time far past ``last_time``.

    Its time moves the watermark past every real window, so append-mode windows are all
    emitted; the marker itself has no tokens and its own window never closes.
    """
    marker_ts = pd.Timestamp(last_time + MARKER_MARGIN, unit="s", tz="UTC")
    sent_at = marker_ts.strftime("%Y-%m-%dT%H:%M:%SZ")
    row = {f.name: None for f in schema.fields}
    row.update({"line_id": -1, "batch_id": -1, "sent_at": sent_at, "value": ""})
    return spark.createDataFrame([row], schema)


def _running_fn(keys: Sequence[str], order: Sequence[str], out: str, last_of: Sequence[str] = ()) -> Callable:
    """Number a group's rows per key, from the totals in its state; with ``last_of``, keep the last row of each such value."""
    keys = list(keys)

    def fn(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *names, counts = state.get if state.exists else ([[] for _ in keys] + [[]])
        totals = dict(zip(zip(*names), counts))
        rows = pd.concat(list(batches), ignore_index=True).drop(columns="_group").sort_values(list(order), kind="stable")
        by_key = rows.groupby(keys, sort=False, dropna=False)
        number = by_key.ngroup().to_numpy()
        found = list(rows.drop_duplicates(keys)[keys].itertuples(index=False, name=None))  # in the order of their numbers
        before = np.array([totals.get(key, 0) for key in found], dtype="int64")
        rows[out] = before[number] + by_key.cumcount().to_numpy() + 1
        totals.update(zip(found, (before + np.bincount(number)).tolist()))
        state.update((*map(list, zip(*totals)), list(totals.values())))
        yield rows.drop_duplicates([*keys, *last_of], keep="last") if last_of else rows

    return fn


def _counted(tokens: DataFrame, keys: Sequence[str], fn: Callable, out: str, mode: str) -> DataFrame:
    """Call ``fn`` once for each of ``KEY_GROUPS`` groups of keys; a group's state holds the totals of its keys."""
    schema = T.StructType([*tokens.schema.fields, T.StructField(out, T.LongType())])
    totals = [T.StructField(f"_{i}", T.ArrayType(tokens.schema[key].dataType)) for i, key in enumerate(keys)]
    state = T.StructType([*totals, T.StructField("_totals", T.ArrayType(T.LongType()))])
    grouped = tokens.withColumn("_group", F.pmod(F.hash(*keys), F.lit(KEY_GROUPS))).groupBy("_group")
    return grouped.applyInPandasWithState(fn, schema, state, mode, GroupStateTimeout.NoTimeout)


def running_counts(tokens: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "count") -> DataFrame:
    """Streaming running count: one output row per token with its key's count so far (append mode).

    Within a micro-batch a key's tokens are numbered in ``order``; across micro-batches the
    total continues from the state store, so counts never reset and survive restarts.
    """
    return _counted(tokens, keys, _running_fn(keys, order, out), out, "append")


def batch_totals(tokens: DataFrame, key: str = "word", batch_col: str = "batch_id", out: str = "count") -> DataFrame:
    """Per source batch and key touched in it, the key's total over all batches so far (update mode)."""
    fn = _running_fn([key], [batch_col], out, last_of=[batch_col])
    return _counted(tokens.select(F.col(batch_col).cast("long"), key), [key], fn, out, "update")


def line_tokens(lines: DataFrame, keep: Sequence[str] = ("line_id", "batch_id")) -> DataFrame:
    return explode_tokens(lines, "value", keep=list(keep))


def daily_counts(
    lines: DataFrame,
    keys: Sequence[str] = ("word",),
    delay: str = "1 hour",
    size: str = "1 day",
) -> DataFrame:
    """Watermarked event-time window counts per key (append mode emits each window once, when it closes).

    Lines without an event time give no tokens. The watermark sits before tokenizing, so an
    end-of-input marker line (no tokens) still advances it.
    """
    timed = with_event_time(lines).filter(F.col("time").isNotNull())
    watermarked = timed.withWatermark("event_ts", delay)
    toks = explode_tokens(watermarked, "value", keep=["event_ts", "time"])
    grouped = toks.groupBy(*keys, F.window("event_ts", size).alias("_w")).agg(F.count(F.lit(1)).alias("count"))
    return grouped.select(*keys, F.col("_w.start").alias("window_start"), "count")


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start a query on everything available now, wait for it to finish, and return it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def archive_by_event_hour(
    lines: DataFrame,
    base: str,
    quarantine: str,
    checkpoint: str,
    max_bytes: int = PART_BYTES_DEFAULT,
) -> StreamingQuery:
    """Continuously archive lines as JSON text in ``yyyy/MM/dd/HH`` folders of their event time.

    Each micro-batch is written by ``foreachBatch`` with file names carrying the batch id, so a
    repeated batch finds its own files and no line is archived twice. Lines without a valid
    event time go, unchanged, to ``quarantine``; no lateness applies.
    """
    timed = with_event_time(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # times are parsed once, not for every part of the work below
        bad = batch.filter(F.col("time").isNull()).drop("time", "event_ts")
        write_once(bad, quarantine, f"batch={batch_id}")
        good = batch.filter(F.col("time").isNotNull()).withColumn(
            "line", json_text([("line_id", "line_id"), ("sent_at", "sent_at"), ("value", "value")])
        )
        write_bucketed(
            good, base, format_utc_seconds("time", HOUR_BUCKET_PATTERN), ["line"], order=["line_id"],
            max_bytes=max_bytes, batch_id=batch_id,
        )
        batch.unpersist()

    return run_available(timed.writeStream.foreachBatch(write_batch), checkpoint)
