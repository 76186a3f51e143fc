"""Tables that grow load by load, where only the parts a load touches are written anew.

A table lies in parts, such as hours. A load merges its rows with those of the parts it touches, writes these parts as new
files, and then publishes a new version: a small file that names the folder of every part. Readers follow the latest version,
so they see a load whole or not at all. A load that fails publishes nothing, and one that comes again is known by its number.

A table has one writer at a time. Files of replaced parts stay, for readers that still hold an earlier version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.sources.files import hadoop_path


class VersionedTable:
    """A table under ``base`` with the columns of ``schema``, in parts by the whole-number column ``part``."""

    def __init__(self, spark: SparkSession, base: str, schema: str, part: str) -> None:
        self.spark, self.base, self.schema, self.part = spark, base.rstrip("/"), schema, part

    def version(self) -> dict:
        """The latest version: its number, the last load and the folder of each part."""
        folder, files = hadoop_path(self.spark, f"{self.base}/versions")
        found = [x.getPath() for x in files.listStatus(folder)] if files.exists(folder) else []
        names = {x.getName(): x for x in found if x.getName().endswith(".json")}
        if not names:
            return {"number": 0, "load": None, "parts": {}}
        stream = files.open(names[max(names)])
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _publish(self, version: dict) -> None:
        """Write the version under another name first, so that it appears whole."""
        target, files = hadoop_path(self.spark, f"{self.base}/versions/{version['number']:012d}.json")
        draft, _ = hadoop_path(self.spark, f"{self.base}/versions/{uuid.uuid4().hex}.draft")
        stream = files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(version).encode()))
        finally:
            stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another writer has published version {version['number']} of {self.base}")

    def applied(self, load: int) -> bool:
        """Whether this load, or a later one, is in the table."""
        last = self.version()["load"]
        return last is not None and load <= last

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of the latest version, or only those of some parts; other parts' files are not opened."""
        folders = self.version()["parts"]
        wanted = folders if parts is None else [str(x) for x in parts if str(x) in folders]
        paths = [f"{self.base}/{folders[x]}/_part={x}" for x in wanted]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, load: int, rows: DataFrame) -> bool:
        """Like ``apply``, with ``rows`` in place of all that the table held."""
        return self.apply(load, rows, None)

    def apply(self, load: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame] | None) -> bool:
        """Add a load and return True, or do nothing and return False if it was added before.

        Loads are numbered in the order they come. ``merge`` gets the load's rows together with all rows of the parts
        they fall in, and returns what these parts hold from now on. Without it, the rows replace the whole table.
        """
        version = self.version()
        if version["load"] is not None and load <= version["load"]:
            return False
        rows = rows.persist()
        try:
            touched = [row[0] for row in rows.select(self.part).distinct().collect()]
            if merge is None:
                version["parts"], merge = {}, lambda new: new
                held = rows
            else:
                held = self.read(touched).unionByName(rows)
            if touched:
                folder = f"data/{load}-{uuid.uuid4().hex}"
                merged = merge(held).withColumn("_part", F.col(self.part))
                merged.hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.base}/{folder}")
                version["parts"] |= {str(x): folder for x in touched}
        finally:
            rows.unpersist()
        self._publish(version | {"number": version["number"] + 1, "load": load})
        return True
