"""User functions: per-row flat maps and maps that need per-task setup and teardown.

The preferred form of a user function is a ``Column -> Column`` callable, which stays inside
the JVM. When the logic needs Python, it runs on Arrow batches (``mapInPandas``), never row by
row through a plain Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_map_columns(df: DataFrame, fn: Callable[[DataFrame], Column], keep: list[str], out: str) -> DataFrame:
    """Apply ``fn``, which builds an array column from the row, and emit one row per element.

    An empty or null array emits nothing; ``pos`` is the element's 0-based index.
    """
    exploded = df.select(*keep, F.posexplode(fn(df)).alias("_pos", out))
    return exploded.select(*keep, F.col("_pos").cast("bigint").alias("pos"), out)


def flat_map_pandas(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to Arrow batches of rows; it may return any number of rows per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def map_with_setup(
    df: DataFrame,
    open_resource: Callable[[], AbstractContextManager],
    fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn(resource, batch)`` with one ``open_resource()`` per task, closed when the task ends.

    ``open_resource`` returns a context manager (a connection, a compiled model, a client); it is
    entered once before the task's first batch and exited after its last one, even on failure.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_resource() as resource:
            for batch in batches:
                yield fn(resource, batch)

    return df.mapInPandas(run, schema)
