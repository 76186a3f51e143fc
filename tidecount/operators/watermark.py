"""Batch replay of a bounded out-of-order watermark, and late-row flags.

A streaming engine advances the watermark as rows arrive: after each row it is the greatest
event time seen so far minus a fixed delay. Replaying that on a table means a running maximum
over the whole arrival order, a global order with no key to partition by. It is computed in two
levels so that no task sees more than one range of the order:

1. the greatest time of each arrival-order range (chunk),
2. a running maximum over the chunk maxima (one row per chunk, so a bounded, small window),
3. the running maximum inside each chunk, combined with the chunks before it. The per-chunk
   table has at most ``chunks`` rows, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecount.functions.timefmt import floor_div
from tidecount.operators.keyed import range_chunk, sized_broadcast

_UNBOUNDED = Window.unboundedPreceding

HOUR = 3600
DAY = 86400


def replay_watermark(
    df: DataFrame,
    time: str,
    order: str,
    delay: int = HOUR,
    out: str = "watermark",
    chunk: Column | None = None,
    chunks: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the greatest non-null ``time`` among rows with a smaller ``order``, minus ``delay``.

    ``order`` must be an integer column (rows that tie on it do not see each other). ``out`` is
    null while no earlier row has a time. ``partitions`` is how many partitions share the ranges
    (default: the session's shuffle partitions).
    """
    if chunk is None:
        chunk = range_chunk(df, order, chunks)
    base = df.withColumn("_wchunk", chunk)
    per_chunk = base.groupBy("_wchunk").agg(F.max(time).alias("_cmax"))
    prior = per_chunk.select(
        "_wchunk",
        F.max("_cmax").over(Window.orderBy("_wchunk").rowsBetween(_UNBOUNDED, -1)).alias("_prior"),
    )
    inside = Window.partitionBy("_wchunk").orderBy(F.col(order)).rangeBetween(_UNBOUNDED, -1)
    shared = base if partitions is None else base.repartition(partitions, "_wchunk")
    local = shared.withColumn("_lmax", F.max(time).over(inside))
    joined = local.join(sized_broadcast(prior), on="_wchunk", how="inner")
    return joined.withColumn(out, F.greatest("_prior", "_lmax") - F.lit(delay)).drop("_wchunk", "_lmax", "_prior")


def window_end(seconds: Column | str, size: int) -> Column:
    """End, in epoch seconds, of the tumbling window of ``size`` seconds holding ``seconds``."""
    return (floor_div(seconds, size) + 1) * F.lit(size)


def is_late(seconds: Column | str, watermark: Column | str, size: int) -> Column:
    """True when the window of ``size`` holding ``seconds`` ends at or before the watermark.

    A null watermark means nothing has been seen yet, so the row is not late.
    """
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    return F.coalesce(window_end(seconds, size) <= wm, F.lit(False))
