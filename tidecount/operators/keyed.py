"""Keyed aggregates: grouped sums, running totals in arrival order, and record merges.

Running totals are the heart of the word-count jobs. A plain ``Window.partitionBy(key)`` sends
every row of a key to one task, and one word (``the``) or one source can hold a large share of
all rows. :func:`running_total` therefore works in two levels:

1. The arrival order is cut into ranges ("chunks"). Each (key, chunk) gets its partial total,
   with map-side partial aggregation.
2. A window over those partial totals (one row per key and chunk, bounded by the number of
   chunks) gives each (key, chunk) the total of all earlier chunks.
3. A window partitioned by (key, chunk) numbers the rows inside the chunk, and the offset of
   step 2 is added by a sort-merge join on (key, chunk) that reuses the window's partitioning
   and order, so only the (much smaller) offsets move.

A hot key is thus spread over as many tasks as it has chunks, and chunks are sized by rows
(:data:`ROWS_PER_CHUNK`), so no task holds more than one chunk of a key at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecount.functions.timefmt import epoch_micros, floor_div

_UNBOUNDED = Window.unboundedPreceding


# Most source rows in one arrival-order range. A (key, range) partition of a running total
# never holds more rows than its range, so this bounds the largest window task.
ROWS_PER_CHUNK = 100_000

# Most rows that may share a value of a dividing key for its keys to be counted in one piece.
ROWS_PER_DIVISION = 1_000_000


def _order_number(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return epoch_micros(col, dtype)
    if not isinstance(dtype, (T.IntegralType, T.DateType)):
        raise TypeError(f"arrival order column {col!r} must be an integer or a timestamp, not {dtype.simpleString()}")
    return F.col(col).cast("bigint")


def range_chunk(df: DataFrame, col: str, chunks: int | None = None, rows_per_chunk: int = ROWS_PER_CHUNK) -> Column:
    """Column mapping ``col`` to one of ``chunks`` equal-width ranges of its values.

    By default there is one range per ``rows_per_chunk`` rows of ``df``, and at least one per
    core, so ranges stay small at any data size and small inputs still run in parallel. One
    aggregate (count, min and max of ``col``) places them; pass the narrowest DataFrame that
    holds ``col`` (the source table, not a derived one) to keep it cheap. The result never
    decreases along ``col``, which is all :func:`running_total` needs for exact results; equal
    widths only matter for balance.
    """
    num = _order_number(df, col)
    n, lo, hi = df.select(F.count(num), F.min(num), F.max(num)).first()
    if lo is None:
        return F.lit(0).cast("bigint")
    if chunks is None:
        try:
            cores = df.sparkSession.sparkContext.defaultParallelism
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) size by rows alone.
            cores = 1
        chunks = max(cores, -(-n // rows_per_chunk))
    width = max(1, -(-(hi - lo + 1) // chunks))
    return floor_div(num - F.lit(lo), width)


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str | None = None, out: str = "count") -> DataFrame:
    """One row per key with the 64-bit sum of ``value`` (or the row count when ``value`` is None)."""
    agg = F.count(F.lit(1)) if value is None else F.sum(F.col(value).cast("bigint"))
    return df.groupBy(*keys).agg(agg.alias(out))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Sequence[str] | None = None,
    out: str | Sequence[str] = "count",
    carry: Sequence[str] = (),
    chunk: Column | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``out``: per key, the total of ``value`` over rows up to and including this one.

    ``order`` lists the arrival-order columns; rows tied on all of them are counted one after
    the other in an unspecified order, which only matters if tied rows differ. With ``value``
    None every row counts one; a list of values (with a list of ``out`` names) gives several
    running totals in the same pass. ``carry`` columns are replaced by their values on the
    key's first row in arrival order. Keys must be non-null. ``chunk`` is an expression on the
    order columns that never decreases along the order (default: :func:`range_chunk` of the
    first order column, computed on ``df``).
    """
    keys, order, carry = list(keys), list(order), list(carry)
    values = [value] if value is None or isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    if len(values) != len(outs):
        raise ValueError("give one output name per value")
    if chunk is None:
        chunk = range_chunk(df, order[0], chunks)
    base = df.withColumn("_chunk", chunk)
    for i, v in enumerate(values):
        base = base.withColumn(f"_v{i}", F.lit(1).cast("bigint") if v is None else F.col(v).cast("bigint"))

    chunk_aggs = [F.sum(f"_v{i}").alias(f"_t{i}") for i in range(len(values))]
    if carry:
        first = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_carry_{c}") for c in carry])
        chunk_aggs.append(F.min(first).alias("_first"))
    per_chunk = base.groupBy(*keys, "_chunk").agg(*chunk_aggs)

    by_key = Window.partitionBy(*keys)
    earlier = by_key.orderBy("_chunk").rowsBetween(_UNBOUNDED, -1)
    offsets = per_chunk.select(
        *keys,
        "_chunk",
        *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0).cast("bigint")).alias(f"_o{i}") for i in range(len(values))],
        *([F.min("_first").over(by_key).alias("_first")] if carry else []),
    )

    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    numbered = base
    for i, v in enumerate(values):
        if v is None:
            local = F.row_number().over(inside).cast("bigint")
        else:
            local = F.sum(f"_v{i}").over(inside.rowsBetween(_UNBOUNDED, Window.currentRow))
        numbered = numbered.withColumn(f"_l{i}", local)

    # The numbered rows are already partitioned and sorted by (key, chunk), so a sort-merge join
    # only moves the offsets; the offsets grow with the data and are never broadcast.
    result = numbered.join(offsets.hint("merge"), on=keys + ["_chunk"], how="inner")
    for i, name in enumerate(outs):
        result = result.withColumn(name, F.col(f"_l{i}") + F.col(f"_o{i}"))
    for c in carry:
        result = result.withColumn(c, F.col(f"_first._carry_{c}"))
    drop = ["_chunk"] + [f"_{p}{i}" for i in range(len(values)) for p in "vlo"] + (["_first"] if carry else [])
    return result.drop(*drop)


def running_count_within(
    df: DataFrame,
    division: str,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "count",
    chunk: Column | None = None,
    most: int = ROWS_PER_DIVISION,
) -> DataFrame:
    """Running row count per ``division`` and ``keys``, where the division (such as a second) keeps most keys small.

    Nearly every row may then have a key of its own, and the partial totals of :func:`running_total` would be as
    large as the data. Only divisions of more than ``most`` rows need them; all others are numbered by one window, none of
    whose partitions is larger than that.
    """
    every = [*keys, division]
    number = F.row_number().over(Window.partitionBy(*every).orderBy(*order)).cast("bigint")
    crowded = df.groupBy(division).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > most)
    crowded = crowded.select(division, F.lit(True).alias("_crowded"))
    if crowded.isEmpty():
        return df.withColumn(out, number)
    marked = df.join(sized_broadcast(crowded), on=division, how="left")
    small = marked.filter(F.col("_crowded").isNull()).withColumn(out, number)
    large = running_total(marked.filter(F.col("_crowded").isNotNull()), every, order, out=out, chunk=chunk)
    return small.unionByName(large).drop("_crowded")


def sized_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Counting a small side is one cheap job; a side beyond the bound joins by shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def merge_first(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: str,
    keep: Sequence[str],
    out: str | None = None,
) -> DataFrame:
    """Merge all records of a key: 64-bit sum of ``value``, and ``keep`` from the record with least ``order``.

    This is the record ``+`` of a reduce: associative, so Spark merges partial results map-side
    and a hot key costs no single task.
    """
    out = out or value
    first = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c).alias(c) for c in keep]))
    agg = df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out), first.alias("_first"))
    return agg.select(*keys, out, *[F.col(f"_first.{c}").alias(c) for c in keep])
