"""An archive of live lines by the hour in which they came in, where finished hours are sealed.

Lines lie as Parquet in ``yyyy/MM/dd/HH`` folders of their ingestion time (UTC). An hour is sealed by a file ``_sealed`` in its
folder once a line of a later hour has come in, or the input has ended; nothing is added to it after that. An archive belongs
to one stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecount.functions.timefmt import HOUR_BUCKET_PATTERN, epoch_micros, format_utc_seconds, micros_to_seconds
from tidecount.sinks.buckets import PART_BYTES_DEFAULT, write_bucketed
from tidecount.sources.files import hadoop_path, read_bucketed
from tidecount.streaming.jobs import run_available

SEAL = "_sealed"
SCHEMA = "line_id long, ingested_at timestamp, value string"


def begin(hour: str) -> int:
    """First second of an hour given as ``yyyy/MM/dd/HH``."""
    return int(datetime.strptime(hour, "%Y/%m/%d/%H").replace(tzinfo=timezone.utc).timestamp())


class SealedArchive:
    """The hours below ``base``."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark, self.base = spark, base.rstrip("/")

    def hours(self, below: str = "") -> Iterator[str]:
        """Hours that hold lines, as ``yyyy/MM/dd/HH``, the latest first; only the folders asked for are listed."""
        folder, files = hadoop_path(self.spark, f"{self.base}/{below}" if below else self.base)
        names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
        for name in sorted(filter(str.isdigit, names), reverse=True):
            path = f"{below}/{name}" if below else name
            if path.count("/") == HOUR_BUCKET_PATTERN.count("/"):
                yield path
            else:
                yield from self.hours(path)

    def seal_of(self, hour: str) -> tuple[int, int] | None:
        """The micro-batch that sealed this hour (-1: the end of the input) and the first second still open; None if unsealed."""
        seal, files = hadoop_path(self.spark, f"{self.base}/{hour}/{SEAL}")
        if not files.exists(seal):
            return None
        stream = files.open(seal)
        try:
            number, still_open = bytes(stream.readAllBytes()).split()
            return int(number), int(still_open)
        finally:
            stream.close()

    def last_seal(self) -> tuple[str | None, tuple[int, int] | None, list[str]]:
        """The latest sealed hour, its seal, and the open hours after it, in order."""
        still_open: list[str] = []
        for hour in self.hours():
            seal = self.seal_of(hour)
            if seal is not None:
                return hour, seal, still_open[::-1]
            still_open.append(hour)
        return None, None, still_open[::-1]

    def seal(self, hours: list[str], number: int, still_open: int) -> None:
        """Seal these hours, the earliest first; a seal is renamed into place, so that it is never seen half written."""
        for hour in hours:
            draft, files = hadoop_path(self.spark, f"{self.base}/{hour}/_draft-{uuid.uuid4().hex}")
            stream = files.create(draft, False)
            stream.write(bytearray(f"{number} {still_open}".encode()))
            stream.close()
            if not files.rename(draft, hadoop_path(self.spark, f"{self.base}/{hour}/{SEAL}")[0]):
                raise OSError(f"could not seal {hour}")

    def end(self) -> None:
        """Seal all open hours once the input has ended. Lines that come nevertheless fall in later hours."""
        hours = self.last_seal()[2]
        if hours:
            self.seal(hours, -1, begin(hours[-1]) + 3600)

    def read(self) -> DataFrame:
        """The lines of all sealed hours: (bucket, line_id, ingested_at, value)."""
        hour = self.last_seal()[0]
        if hour is None:
            return self.spark.createDataFrame([], f"bucket string, {SCHEMA}")
        rows = read_bucketed(self.spark, self.base, fmt="parquet")
        return rows.where(F.col("bucket") <= hour).select("bucket", "line_id", "ingested_at", "value")


def archive_by_ingestion(lines: DataFrame, archive: SealedArchive, checkpoint: str, clock: str | None = None, max_bytes: int = PART_BYTES_DEFAULT) -> StreamingQuery:
    """Add every line (``line_id``, ``value``) to the hour in which it came in, and seal the hours before the latest.

    Ingestion time is the column ``clock``, or else the start of the micro-batch, which Spark keeps in the checkpoint: a
    repeated micro-batch has the same. If the clock runs back into an hour that is over, the start of the open hour counts.
    """
    taken = F.unix_micros(F.current_timestamp()) if clock is None else epoch_micros(clock, lines.schema[clock].dataType)
    stamped = lines.select("line_id", "value", taken.alias("micros"))

    def add(batch: DataFrame, number: int) -> None:
        _, seal, _ = archive.last_seal()
        if seal is None or seal[0] != number:  # else all lines of this micro-batch are there, and only seals may be missing
            micros = F.col("micros") if seal is None else F.greatest("micros", F.lit(seal[1] * 1_000_000))
            rows = batch.select("line_id", F.timestamp_micros(micros).alias("ingested_at"), "value", micros_to_seconds(micros).alias("seconds"))
            size = F.coalesce(F.octet_length("value"), F.lit(0)) + 16
            write_bucketed(rows, archive.base, format_utc_seconds("seconds", HOUR_BUCKET_PATTERN), ["line_id", "ingested_at", "value"], ["line_id"], "parquet", max_bytes, size, batch_id=number)
        hours = archive.last_seal()[2]
        if hours:
            archive.seal(hours[:-1], number, begin(hours[-1]))

    return run_available(stamped.writeStream.foreachBatch(add), checkpoint)
