"""Bucketed Avro archives written in many small loads, whose files are merged into few large ones at the end."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecount.sinks.avro import avro_options
from tidecount.sinks.buckets import PART_BYTES_DEFAULT, stage_and_publish
from tidecount.sources.files import exists, hadoop_path, list_files, qualified, read_bucketed


class ArchiveLoader:
    """Writes a new bucketed archive load by load and merges the files that it has written itself.

    Files are named by a number that rises with each step, so that name order is the order in which records came. Files of
    other runs are never touched: the archive must not exist before.
    """

    def __init__(self, spark: SparkSession, base: str, schema: str, columns: list[str]) -> None:
        self.spark, self.base, self.schema, self.columns = spark, base.rstrip("/"), schema, columns
        self._step = 0
        self._small: list[str] = []

    def _write(self, rows: DataFrame, order: list[str]) -> list[str]:
        if not self._step and exists(self.spark, self.base):
            raise FileExistsError(self.base)
        self._step += 1
        return stage_and_publish(self.spark, rows, self.columns, self.base, "avro", order, "avro", avro_options(schema=self.schema), f"file-{self._step:06d}", batch_id=0)

    def add(self, rows: DataFrame, order: list[str]) -> None:
        """Add rows that carry ``_bucket`` and ``_part``, one file for each such pair, in this order within a file."""
        self._small += self._write(rows, order)

    def merge(self, max_bytes: int = PART_BYTES_DEFAULT) -> int:
        """Merge each bucket's files, in name order, into files of about ``max_bytes``; return how many were replaced.

        No record or order changes. Old files go only once all new ones are in place. What has been merged, or is alone in
        its bucket, stays as it is, so a second run does nothing.
        """
        if not self._small:
            return 0
        prefix = f"{qualified(self.spark, self.base)}/"
        sizes = {path.removeprefix(prefix): size for path, size in list_files(self.spark, self.base)}
        buckets = defaultdict(list)
        for name in sorted(x.removeprefix(f"{self.base}/") for x in self._small):
            buckets[name.rpartition("/")[0]].append(name)
        target: dict[str, int] = {}
        for names in buckets.values():
            before, parts = 0, []
            for name in names:
                parts.append(before // max_bytes)
                before += sizes[name]
            if len(set(parts)) < len(parts):
                target |= dict(zip(names, parts, strict=True))
        if target:
            rows = read_bucketed(self.spark, self.base, fmt="avro", schema=self.schema, paths=[f"{self.base}/{x}" for x in target], positions=True)
            parts = self.spark.createDataFrame(list(target.items()), "name string, _part long")
            rows = rows.withColumn("name", F.concat_ws("/", "bucket", "file")).join(parts, "name")
            self._write(rows.withColumnRenamed("bucket", "_bucket"), ["pos"])
            path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
            _, files = hadoop_path(self.spark, self.base)
            with ThreadPoolExecutor(16) as pool:
                list(pool.map(lambda x: files.delete(path_of(f"{self.base}/{x}"), False), target))
        self._small = []
        return len(target)

    def read(self) -> DataFrame:
        """All records with ``bucket``, ``pos`` (place in the bucket) and ``part`` (place of the file), both from 0."""
        rows = read_bucketed(self.spark, self.base, fmt="avro", schema=self.schema, positions=True)
        files = rows.select("bucket", "file").distinct()
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("file")) - 1
        return rows.join(files.withColumn("part", place), ["bucket", "file"])
