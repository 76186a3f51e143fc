"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows of a table in one partition, where what a task holds in memory grows with them.
ROWS_PER_PARTITION = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet scans prune columns and push filters down, so callers select and filter freely.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def partitions_for(df: DataFrame, rows: int | None = None) -> int:
    """How many partitions share out ``df`` with about ``rows`` rows in each (default: ``ROWS_PER_PARTITION``); at least one for every core.

    A fixed number of partitions makes every task larger as the input grows. Pass the source table, whose rows are counted from
    its footers.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) size by rows alone.
        cores = 1
    return max(cores, -(-df.count() // (rows or ROWS_PER_PARTITION)))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its scan has fewer partitions than the cluster has cores.

    A table stored as a few large row groups scans in a few tasks, and per-row work such as
    tokenizing long texts would then run there alone. Large inputs already scan in many tasks
    and are returned unchanged, so they pay no extra shuffle.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        scanned = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return df
    if scanned >= target:
        return df
    return df.repartition(target, key)


def literal_lines(spark: SparkSession, lines: list[str], order: str = "seq", value: str = "value") -> DataFrame:
    """A small bounded dataset of given text lines, with their 0-based position as the order column."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], f"{order} bigint, {value} string")
