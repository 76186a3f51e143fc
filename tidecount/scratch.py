"""Output locations for jobs that write and read back, under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidecount.sources.files import hadoop_path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), shared by all executors.

    Only when the session has none (a local session, as in tests) is a fresh local folder set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidecount-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def written_once(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` as a Parquet table that several targets can read without repeating the work; it is deleted afterwards.

    Takes a fraction of the space of ``checkpoint()``, whose files hold whole rows uncompressed and stay.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "written-once")
    try:
        rows.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        table, files = hadoop_path(spark, path)
        files.delete(table, True)
