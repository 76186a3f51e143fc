"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecount.scratch import fresh_path
from tidecount.sources.files import hadoop_path


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet and read them back: later steps neither repeat the work nor depend on one executor.

    Takes a fraction of the space of ``checkpoint()``, which suits small tables.
    """
    path = fresh_path(rows.sparkSession, "table")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Latest:
    """A table that is written anew again and again, each time from what it held before; only the last version is kept."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.path = spark, None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, read them back and delete the version before, which nothing may read any more."""
        path = fresh_path(self.spark, "table")
        rows.write.parquet(path)
        if self.path:
            old, files = hadoop_path(self.spark, self.path)
            files.delete(old, True)
        self.path = path
        return self.spark.read.schema(rows.schema).parquet(path)
