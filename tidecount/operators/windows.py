"""Time windows over keyed rows: tumbling (with offset), sliding, keyless, reports, reduce, min/max, fold.

Event time is given in epoch seconds and window starts are integers (:class:`EventWindows`),
so no time zone is involved and grouping stays on primitive keys. Aggregates are plain
``groupBy`` aggregations, so Spark combines them map-side and a keyless window (all words
together) still runs in parallel. Streaming jobs use Spark's ``window`` function instead, which
the state store's watermark eviction understands (:mod:`tidecount.streaming.jobs`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecount.functions.timefmt import floor_div
from tidecount.operators.keyed import range_chunk


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class EventWindows:
    """Tumbling or sliding windows over event time given in epoch seconds.

    Windows are ``[k * slide + offset, k * slide + offset + size)`` for every integer ``k``; the
    offset is reduced modulo the slide, so it may be negative or larger than the window. A time
    falls in ``size / slide`` windows. Starts are plain integers, so grouping by them is cheap
    and needs no time zone.
    """

    seconds: Column | str
    size: int
    slide: int | None = None
    offset: int = 0

    def __post_init__(self):
        slide = self.slide or self.size
        if self.size <= 0 or slide <= 0 or self.size % slide:
            raise ValueError("window size and slide must be positive and the slide must divide the size")

    def assign(self, df: DataFrame, out: str = "_ws") -> DataFrame:
        """Add ``out``, a window start in epoch seconds; a sliding window repeats each row per window."""
        slide = self.slide or self.size
        off = self.offset % slide
        t = _col(self.seconds)
        last_start = floor_div(t - F.lit(off), slide) * slide + F.lit(off)
        copies = self.size // slide
        if copies == 1:
            return df.withColumn(out, last_start)
        with_k = df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        return with_k.withColumn(out, last_start - F.col("_k") * slide).drop("_k")

    def bounds(self, start: str = "_ws") -> list[Column]:
        return [
            F.timestamp_seconds(F.col(start)).alias("window_start"),
            F.timestamp_seconds(F.col(start) + F.lit(self.size)).alias("window_end"),
        ]


def window_counts(
    df: DataFrame,
    keys: Sequence[str],
    windows: EventWindows,
    value: str | None = None,
    out: str = "count",
) -> DataFrame:
    """One row per key and window holding it: ``keys``, ``window_start``, ``window_end`` and ``out``.

    ``out`` is the row count, or the 64-bit sum of ``value``.
    """
    agg = F.count(F.lit(1)) if value is None else F.sum(F.col(value).cast("bigint"))
    grouped = windows.assign(df).groupBy(*keys, "_ws").agg(agg.alias(out))
    return grouped.select(*keys, *windows.bounds(), out)


def window_report(df: DataFrame, keys: Sequence[str], windows: EventWindows) -> DataFrame:
    """Per key and window: the record count and ``Window TimeWindow{start=S, end=E} count: N``.

    S and E are the window bounds in epoch milliseconds.
    """
    grouped = windows.assign(df).groupBy(*keys, "_ws").agg(F.count(F.lit(1)).alias("count"))
    start_ms = F.col("_ws") * 1000
    end_ms = (F.col("_ws") + F.lit(windows.size)) * 1000
    report = F.format_string("Window TimeWindow{start=%d, end=%d} count: %d", start_ms, end_ms, F.col("count"))
    return grouped.select(*keys, windows.bounds()[0], "count", report.alias("report"))


def window_min_max(df: DataFrame, keys: Sequence[str], windows: EventWindows, value: str) -> DataFrame:
    """Per key and window: smallest and largest ``value`` and the number of records."""
    grouped = windows.assign(df).groupBy(*keys, "_ws").agg(
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.count(F.lit(1)).alias("records"),
    )
    return grouped.select(*keys, windows.bounds()[0], f"min_{value}", f"max_{value}", "records")


def window_reduce(
    df: DataFrame, keys: Sequence[str], windows: EventWindows, value: str, order: str, keep: Sequence[str]
) -> DataFrame:
    """Merge the records of each key and window: 64-bit sum of ``value``, ``keep`` from the first record by ``order``."""
    first = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c).alias(c) for c in keep]))
    grouped = windows.assign(df).groupBy(*keys, "_ws").agg(
        F.sum(F.col(value).cast("bigint")).alias(value), first.alias("_first")
    )
    return grouped.select(*keys, windows.bounds()[0], value, *[F.col(f"_first.{c}").alias(c) for c in keep])


def window_fold_text(
    df: DataFrame,
    keys: Sequence[str],
    windows: EventWindows,
    piece: Column,
    order: str,
    init: str = "",
    sep: str = ",",
    chunks: int | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Fold each key's window, in ``order``, into ``init`` followed by ``sep`` + piece for every record.

    Appending text is associative, so the fold runs in two levels: each (key, window,
    arrival-order range) folds its own records, then the partial texts are joined in range
    order. No task gathers more than one range of a key's records, plus one partial text per
    range.
    """
    if chunk is None:
        chunk = range_chunk(df, order, chunks)
    base = windows.assign(df).select(
        *keys, "_ws", chunk.alias("_chunk"), F.col(order).alias("_o"), piece.cast("string").alias("_p")
    )
    partial = base.groupBy(*keys, "_ws", "_chunk").agg(
        F.array_sort(F.collect_list(F.struct("_o", "_p"))).alias("_items")
    )
    partial = partial.select(
        *keys, "_ws", "_chunk", F.concat_ws("", F.transform("_items", lambda x: F.concat(F.lit(sep), x["_p"]))).alias("_text")
    )
    whole = partial.groupBy(*keys, "_ws").agg(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"))
    folded = F.concat(F.lit(init), F.concat_ws("", F.transform("_parts", lambda x: x["_text"])))
    return whole.select(*keys, windows.bounds()[0], folded.alias("folded"))


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    windows: EventWindows,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``fn`` over whole key windows; it returns any number of rows of ``schema``.

    Rows get ``window_start`` and ``window_end``, are hash-partitioned by key and window, and are
    sorted inside each partition. ``fn`` then receives Arrow batches as pandas DataFrames that
    hold one or more *complete* key windows (a window cut by a batch boundary is carried over to
    the next call), so it can work on many groups per call, for example with ``groupby``. One
    call holds at most one batch plus one carried window in memory. ``partitions`` is how many
    partitions share the windows (default: the session's shuffle partitions).
    """
    framed = windows.assign(df).select("*", *windows.bounds()).drop("_ws")
    group_cols = [*keys, "window_start"]
    shared = framed.repartition(*group_cols) if partitions is None else framed.repartition(partitions, *group_cols)
    ordered = shared.sortWithinPartitions(*group_cols)

    def run(batches):
        def of_window(rows: pd.DataFrame, one: pd.Series) -> pd.Series:
            same = [rows[c].isna() if pd.isna(one[c]) else rows[c] == one[c] for c in group_cols]
            return pd.concat(same, axis=1).all(axis=1)

        def made_of(*pieces: pd.DataFrame) -> pd.DataFrame:
            return fn(pd.concat(pieces, ignore_index=True))

        held: list[pd.DataFrame] = []  # pieces of the window that is not yet complete
        for batch in batches:
            if batch.empty:
                continue
            tail = of_window(batch, batch.iloc[-1])
            if held and not (tail.all() and of_window(held[0].iloc[:1], batch.iloc[-1]).all()):
                yield made_of(*held, batch[~tail])
                held = []
            elif not held and not tail.all():
                yield made_of(batch[~tail])
            held.append(batch[tail])
        if held:
            yield made_of(*held)

    return ordered.mapInPandas(run, schema)
