"""Archive jobs: text, delimited and Avro exports, and time-bucketed archives, each read back.

Every job writes to a fresh folder under the session's checkpoint folder (see
:mod:`tidecount.scratch`), then returns the written data as read back from storage, so a
caller sees exactly what landed on disk. Bucketed archives use bare ``yyyy/MM/dd/HH``
directories with size-bounded ``file-part-<part>-<k>`` files (:mod:`tidecount.sinks.buckets`).
Records that cannot be written under the archive's required schema go to a quarantine
dataset beside the archive instead of failing the write.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.render import json_text, named_text, pair_text, tuple_text
from tidecount.functions.timefmt import (
    CLOCK_HOUR_PATTERN,
    HOUR_BUCKET_PATTERN,
    floor_div,
    format_utc_seconds,
    iso_utc_from_seconds,
    ntz_epoch_micros,
)
from tidecount.functions.tokens import tokens
from tidecount.operators.keyed import running_count_within, running_total
from tidecount.operators.tokenize import explode_tokens
from tidecount.operators.validate import split_valid
from tidecount.plans import eventtime
from tidecount.plans.common import line_chunk, lines, records_in_seconds, second_counts, timed_lines, valid_archive_records
from tidecount.scratch import fresh_path, written_once
from tidecount.sinks import avro as avro_sink
from tidecount.sinks.buckets import PART_BYTES_DEFAULT, PART_BYTES_PROCESSING_TIME, begin_archive, write_bucketed, write_once
from tidecount.sinks.text import print_lines, read_csv, read_lines, write_csv, write_lines
from tidecount.sources.files import exists, list_files, read_bucketed, relative_name
from tidecount.sources.tables import read_table

ARCHIVE_COLUMNS = ["word", "count", "time", "dt"]

# Upper bound of one archive record's Avro encoding: two string lengths and two variable-length
# integers of at most 5 and 10 bytes, plus the text bytes.
_AVRO_RECORD_OVERHEAD = 2 * 5 + 5 + 10


def avro_record_bytes():
    return F.octet_length("word") + F.octet_length("dt") + F.lit(_AVRO_RECORD_OVERHEAD)


def _quarantine(df: DataFrame, base: str) -> str:
    path = f"{base}.quarantine"
    df.write.mode("errorifexists").parquet(path)
    return path


def _records_in_seconds_all(spark: SparkSession, folder: str) -> DataFrame:
    recs = records_in_seconds(spark, folder, "seq", "source_id", "word", "count", "time", "dt")
    return recs.withColumn("time_s", F.col("seconds")).drop("seconds")


def write_event_hour_archive(
    spark: SparkSession, folder: str, base: str, max_bytes: int = PART_BYTES_DEFAULT, run: str | None = None
) -> str:
    """Route valid records, ``time`` in seconds, into hourly Avro buckets of their event time.

    Invalid records (a null field) go, unchanged, to ``<base>.quarantine``. Within a bucket,
    files in name order and records in file order follow ``seq``. With the name of a ``run``, an
    attempt that was stopped can be repeated: nothing is lost or written twice.
    """
    recs = _records_in_seconds_all(spark, folder)
    good, bad = split_valid(recs, ARCHIVE_COLUMNS)
    begin_archive(spark, base, run)
    if run is None:
        _quarantine(bad, base)
    else:
        write_once(bad, *f"{base.rstrip('/')}.quarantine".rsplit("/", 1))
    good = good.select("seq", "word", "count", F.col("time_s").alias("time"), "dt")
    write_bucketed(
        good,
        base,
        format_utc_seconds("time", HOUR_BUCKET_PATTERN),
        ARCHIVE_COLUMNS,
        order=["seq"],
        fmt="avro",
        max_bytes=max_bytes,
        row_bytes=avro_record_bytes(),
        options=avro_sink.avro_options("uncompressed"),
        run=run,
    )
    return base


def text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every line piece of the feed written as UTF-8 text to a new folder and read back as ``line``.

    A value is cut at ``\\r\\n``, ``\\n`` or ``\\r``; a terminator at its very end adds no empty
    line, and an empty value is one empty line.
    """
    feed = lines(spark, folder).filter(F.col("value").isNotNull())
    pieces = F.split(F.col("value"), r"\r\n|\n|\r", -1)
    trimmed = F.when(
        F.col("value").rlike(r"(\r\n|\n|\r)\z"), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    out = feed.select(F.explode(trimmed).alias("line"))
    path = write_lines(out, "line", fresh_path(spark, "text-round-trip"))
    return read_lines(spark, path)


def csv_export(spark: SparkSession, folder: str, sep: str = ",", row_sep: str = "\n") -> DataFrame:
    """Raw lines exported as delimited text with the given delimiters, read back with the same settings."""
    cols = ["line_id", "source_id", "received_at", "value"]
    path = write_csv(lines(spark, folder).select(*cols), fresh_path(spark, "csv-export"), sep, row_sep)
    return read_csv(spark, path, "line_id bigint, source_id bigint, received_at timestamp, value string", sep, row_sep)


def avro_export(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records, ``time`` in seconds, as uncompressed Avro with the archive schema, read back.

    Invalid records are quarantined beside the export; within each file records keep ``seq`` order.
    """
    recs = _records_in_seconds_all(spark, folder)
    good, bad = split_valid(recs, ARCHIVE_COLUMNS)
    base = fresh_path(spark, "avro-export")
    _quarantine(bad, base)
    out = good.select("seq", "word", "count", F.col("time_s").alias("time"), "dt").sortWithinPartitions("seq")
    avro_sink.write_avro(avro_sink.archive_records(out), base)
    return avro_sink.read_avro(spark, base)


def avro_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Records written to Avro and read back unchanged, with ``pos``: file name order, then file order.

    Files are range-partitioned by ``seq`` and sorted, so position ``pos`` holds the pos-th
    record by ``seq``; free text such as ``dt`` is never parsed.
    """
    recs = read_table(spark, folder, "timed_counts")
    valid = recs.filter(
        F.col("word").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull() & F.col("dt").isNotNull()
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = valid.repartitionByRange(parts, "seq").sortWithinPartitions("seq")
    path = avro_sink.write_avro(avro_sink.archive_records(ordered), fresh_path(spark, "avro-round-trip"))
    back = read_bucketed(spark, path, fmt="avro", schema=avro_sink.ARCHIVE_SCHEMA, positions=True)
    return back.select("pos", *ARCHIVE_COLUMNS)


def avro_codec_export(
    spark: SparkSession,
    folder: str,
    codec: str = "deflate",
    level: int | None = 6,
    block_size: int | None = 64 * 1024,
) -> DataFrame:
    """The Avro export with a chosen codec, level and block size; every file's header is checked."""
    recs = _records_in_seconds_all(spark, folder)
    good, _ = split_valid(recs, ARCHIVE_COLUMNS)
    out = good.select("seq", "word", "count", F.col("time_s").alias("time"), "dt").sortWithinPartitions("seq")
    path = avro_sink.write_avro(avro_sink.archive_records(out), fresh_path(spark, "avro-codec"), codec, level, block_size)
    expected = "null" if codec == "uncompressed" else codec
    for file, _size in list_files(spark, path):
        if file.endswith(".avro") and avro_sink.codec_of(spark, file) != expected:
            raise RuntimeError(f"{file} is not written with codec {codec}")
    return avro_sink.read_avro(spark, path)


def event_hour_avro_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records routed into hourly Avro buckets by event time, read back with their position in the bucket."""
    base = write_event_hour_archive(spark, folder, fresh_path(spark, "event-hour-avro"))
    back = read_bucketed(spark, base, fmt="avro", schema=avro_sink.ARCHIVE_SCHEMA, positions=True)
    return back.select("bucket", "pos", *ARCHIVE_COLUMNS)


def bare_layout_avro_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly Avro archive in bare date folders: one row per file with its relative path and record count."""
    base = write_event_hour_archive(spark, folder, fresh_path(spark, "bare-layout"))
    back = read_bucketed(spark, base, fmt="avro", schema=avro_sink.ARCHIVE_SCHEMA)
    return back.groupBy(F.concat_ws("/", "bucket", "file").alias("path")).agg(F.count(F.lit(1)).alias("records"))


def hour_paths(base: str, start: datetime, end: datetime) -> list[str]:
    """Bucket folders ``<base>/yyyy/MM/dd/HH`` of every whole UTC hour in ``[start, end)``."""
    t = start.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)
    end = end.astimezone(timezone.utc)
    out = []
    while t < end:
        out.append(f"{base.rstrip('/')}/{t:%Y/%m/%d/%H}")
        t += timedelta(hours=1)
    return out


def scan_time_range(spark: SparkSession, base: str, start: datetime, end: datetime) -> DataFrame:
    """Records of an hourly Avro archive whose bucket hour lies in ``[start, end)``; only those folders are listed and opened."""
    paths = [p for p in hour_paths(base, start, end) if exists(spark, p)]
    if not paths:
        schema = "bucket string, word string, count int, time bigint, dt string"
        return spark.createDataFrame([], schema)
    back = read_bucketed(spark, base, fmt="avro", schema=avro_sink.ARCHIVE_SCHEMA, paths=paths)
    return back.select("bucket", *ARCHIVE_COLUMNS)


def avro_time_range_scan(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 6, 3, 0, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 6, 4, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the hourly Avro archive from the records, then read only the buckets inside ``[start, end)``."""
    base = write_event_hour_archive(spark, folder, fresh_path(spark, "avro-range"))
    return scan_time_range(spark, base, start, end)


def event_hour_text_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records as compact JSON lines in hourly folders of their event time, read back as (bucket, line)."""
    recs = _records_in_seconds_all(spark, folder)
    good, bad = split_valid(recs, ARCHIVE_COLUMNS)
    base = fresh_path(spark, "event-hour-text")
    _quarantine(bad, base)
    out = good.select("seq", json_text([("word", "word"), ("count", "count"), ("time", "time_s"), ("dt", "dt")]).alias("line"), "time_s")
    write_bucketed(out, base, format_utc_seconds("time_s", HOUR_BUCKET_PATTERN), ["line"], order=["seq"])
    return read_bucketed(spark, base).select("bucket", F.col("value").alias("line"))


def _line_json(feed: DataFrame) -> DataFrame:
    return feed.withColumn("line", json_text([("line_id", "line_id"), ("value", "value")]))


def clock_hour_text_buckets(spark: SparkSession, folder: str, pattern: str = CLOCK_HOUR_PATTERN) -> DataFrame:
    """Raw lines as JSON text in processing-time buckets (clock: ``received_at``), part files rolled at 128 MiB."""
    feed = _line_json(lines(spark, folder))
    base = fresh_path(spark, "clock-hour-text")
    bucket = format_utc_seconds(F.unix_seconds("received_at"), pattern)
    write_bucketed(feed, base, bucket, ["line"], order=["line_id"], max_bytes=PART_BYTES_PROCESSING_TIME)
    return read_bucketed(spark, base).select("bucket", F.col("value").alias("line"))


def size_bounded_parts(spark: SparkSession, folder: str, max_bytes: int = PART_BYTES_DEFAULT) -> DataFrame:
    """Hourly JSON-line archive of non-null lines with a part-size bound; one row per file with its bytes and lines."""
    feed = _line_json(lines(spark, folder).filter(F.col("value").isNotNull()))
    base = fresh_path(spark, "size-bounded")
    bucket = format_utc_seconds(F.unix_seconds("received_at"), HOUR_BUCKET_PATTERN)
    write_bucketed(feed, base, bucket, ["line"], order=["line_id"], max_bytes=max_bytes)
    sizes = spark.createDataFrame(list_files(spark, base), "_file string, bytes bigint")
    sizes = sizes.select(relative_name(spark, base).alias("_rel"), "bytes")
    counts = read_bucketed(spark, base).groupBy("bucket", "file").agg(F.count(F.lit(1)).alias("lines"))
    joined = counts.join(sizes, F.concat_ws("/", counts.bucket, counts.file) == sizes._rel, "inner")
    return joined.select("bucket", "file", "bytes", "lines")


def hourly_word_count_avro_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and event-time hour, the token count archived as Avro in the hour's bucket, read back."""
    timed = timed_lines(spark, folder, "line_id", "value").filter(F.col("time").isNotNull())
    toks = explode_tokens(timed, "value", keep=["time"])
    hour = floor_div("time", 3600) * 3600
    counts = toks.groupBy("word", hour.alias("time")).agg(F.count(F.lit(1)).cast("int").alias("count"))
    recs = counts.select("word", "count", "time", iso_utc_from_seconds("time").alias("dt"))
    base = fresh_path(spark, "hourly-word-avro")
    write_bucketed(
        recs, base, format_utc_seconds("time", HOUR_BUCKET_PATTERN), ARCHIVE_COLUMNS, order=["time", "word"],
        fmt="avro", row_bytes=avro_record_bytes(), options=avro_sink.avro_options("uncompressed"),
    )
    back = read_bucketed(spark, base, fmt="avro", schema=avro_sink.ARCHIVE_SCHEMA)
    return back.select("bucket", *ARCHIVE_COLUMNS)


# Hourly totals delivered as Avro: count is a long, time the hour start, dt its UTC text.
HOURLY_TOTALS_SCHEMA = (
    '{"type":"record","name":"HourlyWordTotal","namespace":"tidecount.archive","fields":['
    '{"name":"word","type":"string"},{"name":"count","type":"long"},'
    '{"name":"time","type":"long"},{"name":"dt","type":"string"}]}'
)


def fan_out_write(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Hourly word totals computed once, then printed, archived as text and archived as Avro; both archives read back.

    The totals are checkpointed once, so the three targets do not recompute them, and each
    target keeps its own format and options.
    """
    recs = valid_archive_records(spark, folder)
    hour = floor_div("time", 3600) * 3600
    totals = recs.groupBy("word", hour.alias("hour")).agg(F.sum(F.col("count").cast("bigint")).alias("count")).checkpoint()
    if console:
        print_lines(totals, pair_text("word", "count"))
    bucket = format_utc_seconds("hour", HOUR_BUCKET_PATTERN)
    text_base = fresh_path(spark, "fan-out-text")
    write_bucketed(totals.withColumn("line", pair_text("word", "count")), text_base, bucket, ["line"], order=["hour", "word"])
    avro_base = fresh_path(spark, "fan-out-avro")
    avro_rows = totals.select("word", "count", F.col("hour").alias("time"), iso_utc_from_seconds("hour").alias("dt"))
    write_bucketed(
        avro_rows, avro_base, format_utc_seconds("time", HOUR_BUCKET_PATTERN), ARCHIVE_COLUMNS, order=["time", "word"], fmt="avro", row_bytes=avro_record_bytes(),
        options=avro_sink.avro_options("uncompressed", schema=HOURLY_TOTALS_SCHEMA),
    )
    text_back = read_bucketed(spark, text_base)
    parsed = F.regexp_extract("value", r"^\((.*),(-?[0-9]+)\)$", 1)
    hour_start = F.timestamp_micros(ntz_epoch_micros(F.to_timestamp_ntz("bucket", F.lit("yyyy/MM/dd/HH"))))
    text_rows = text_back.select(
        F.lit(1).alias("target"),
        parsed.alias("word"),
        hour_start.alias("window_start"),
        F.regexp_extract("value", r"^\((.*),(-?[0-9]+)\)$", 2).cast("bigint").alias("count"),
    )
    avro_back = read_bucketed(spark, avro_base, fmt="avro", schema=HOURLY_TOTALS_SCHEMA)
    avro_rows = avro_back.select(F.lit(2).alias("target"), "word", F.timestamp_seconds("time").alias("window_start"), "count")
    return text_rows.unionByName(avro_rows)


@contextmanager
def _running_lines(spark: SparkSession, folder: str, render, reused: bool) -> Iterator[DataFrame]:
    """Running word counts in arrival order with their rendered text ``line`` and ``received_at``.

    When the result feeds more than one target (``reused``), the counts are written once, so that
    no target recomputes them, and deleted when all targets are done.
    """
    toks = explode_tokens(lines(spark, folder), "value", keep=["line_id", "received_at"])
    counted = running_total(toks, ["word"], ["line_id", "pos"], chunk=line_chunk(spark, folder))
    with written_once(counted) if reused else nullcontext(counted) as counts:
        yield counts.withColumn("line", render(F.col("word"), F.col("count")))


def _export_lines(spark: SparkSession, folder: str, render, name: str, console: bool) -> DataFrame:
    with _running_lines(spark, folder, render, console) as counted:
        if console:
            print_lines(counted, "line")
        ordered = counted.sortWithinPartitions("line_id", "pos")
        path = write_lines(ordered, "line", fresh_path(spark, name))
    return read_lines(spark, path)


def running_count_text_export(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Running word counts as ``(word,n)`` lines written to a new folder, printed, and read back as ``line``."""
    return _export_lines(spark, folder, pair_text, "running-count-text", console)


def named_record_running_count(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Running word counts as ``WordCount(word,n)`` lines written to a new folder, printed, and read back."""
    return _export_lines(spark, folder, named_text, "named-record-running", console)


def running_count_clock_buckets(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Running ``(word,n)`` lines in ``yyyy-MM-dd--HH`` processing-time buckets of ``received_at``, parts rolled at 400 MiB."""
    base = fresh_path(spark, "running-clock-buckets")
    bucket = format_utc_seconds(F.unix_seconds("received_at"), CLOCK_HOUR_PATTERN)
    with _running_lines(spark, folder, pair_text, console) as counted:
        if console:
            print_lines(counted, "line")
        write_bucketed(counted, base, bucket, ["line"], order=["line_id", "pos"])
    return read_bucketed(spark, base).select("bucket", F.col("value").alias("line"))


def running_count_two_hourly_archives(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Running ``(word,n)`` lines computed once, printed, and written to two hourly ``yyyy/MM/dd/HH`` archives."""
    bucket = format_utc_seconds(F.unix_seconds("received_at"), HOUR_BUCKET_PATTERN)
    out = None
    with _running_lines(spark, folder, pair_text, reused=True) as counted:
        if console:
            print_lines(counted, "line")
        for target in (1, 2):
            base = fresh_path(spark, f"running-hourly-{target}")
            write_bucketed(counted, base, bucket, ["line"], order=["line_id", "pos"], max_bytes=PART_BYTES_PROCESSING_TIME)
            back = read_bucketed(spark, base).select(F.lit(target).alias("target"), "bucket", F.col("value").alias("line"))
            out = back if out is None else out.unionByName(back)
    return out


def per_second_count_clock_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word counts in one-second processing-time windows as ``(word,n)`` lines in hourly ``yyyy-MM-dd--HH`` buckets."""
    base = fresh_path(spark, "per-second-clock")
    with written_once(second_counts(spark, folder)) as counts:
        out = counts.withColumn("line", pair_text("word", "count"))
        write_bucketed(out, base, format_utc_seconds("second", CLOCK_HOUR_PATTERN), ["line"], order=["second", "word"])
    return read_bucketed(spark, base).select("bucket", F.col("value").alias("line"))


def timed_running_count_hourly_avro(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Tokens stamped with event time, running counts per (word, second), archived as hourly Avro buckets.

    Within a bucket each (word, time) shows counts 1, 2, 3... in file order.
    """
    timed = timed_lines(spark, folder, "line_id", "value").filter(F.col("time").isNotNull())
    toks = explode_tokens(timed, "value", keep=["line_id", "time"])
    counted = running_count_within(toks, "time", ["word"], ["line_id", "pos"], chunk=line_chunk(spark, folder))
    base = fresh_path(spark, "timed-running-avro")
    with written_once(counted.select("line_id", "pos", "word", F.col("count").cast("int").alias("count"), "time")) as stored:
        recs = stored.withColumn("dt", iso_utc_from_seconds("time"))
        if console:
            print_lines(recs, tuple_text("WordCountWithTime", "word", "count", "time", "dt"))
        write_bucketed(
            recs, base, format_utc_seconds("time", HOUR_BUCKET_PATTERN), ARCHIVE_COLUMNS, order=["line_id", "pos"],
            fmt="avro", row_bytes=avro_record_bytes(), options=avro_sink.avro_options("uncompressed"),
        )
    back = read_bucketed(spark, base, fmt="avro", schema=avro_sink.ARCHIVE_SCHEMA)
    return back.select("bucket", "word", "time", "count", "dt")


# Text form WordCountWithTime(word,count,time,dt); the word may hold commas, the rest cannot.
_TIMED_LINE = r"^WordCountWithTime\((.*),(-?[0-9]+),(-?[0-9]+),([^,]*)\)$"


def watermarked_daily_count_archives(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Daily (word, second) counts with the one-hour watermark as ``WordCountWithTime(...)`` lines in two hourly archives."""
    bucket = format_utc_seconds("time", HOUR_BUCKET_PATTERN)
    out = None
    with written_once(eventtime.daily_count_by_word_and_time(spark, folder)) as counts:
        rows = counts.withColumn("line", tuple_text("WordCountWithTime", "word", "count", "time", iso_utc_from_seconds("time")))
        if console:
            print_lines(rows, "line")
        for target in (1, 2):
            base = fresh_path(spark, f"watermarked-daily-{target}")
            write_bucketed(rows, base, bucket, ["line"], order=["time", "word"])
            back = read_bucketed(spark, base).select(
                F.lit(target).alias("target"),
                "bucket",
                F.regexp_extract("value", _TIMED_LINE, 1).alias("word"),
                F.regexp_extract("value", _TIMED_LINE, 3).cast("bigint").alias("time"),
                F.regexp_extract("value", _TIMED_LINE, 2).cast("bigint").alias("count"),
                F.col("value").alias("line"),
            )
            out = back if out is None else out.unionByName(back)
    return out


# DuckDB statements for the archives' read-back rows.
VALID_RECORDS_CTE = """
r AS (
  SELECT t.*, CASE WHEN s.time_unit = 's' THEN t.time ELSE CAST(floor(t.time / 1000) AS BIGINT) END AS secs
  FROM timed_counts t LEFT JOIN line_sources s USING (source_id)
), v AS (
  SELECT * FROM r WHERE word IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL AND dt IS NOT NULL
)"""

AVRO_EXPORT_SQL = f"WITH {VALID_RECORDS_CTE} SELECT word, count, secs AS time, dt FROM v"

AVRO_CODEC_EXPORT_SQL = AVRO_EXPORT_SQL

AVRO_ROUND_TRIP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS BIGINT) AS pos, word, count, time, dt
FROM timed_counts WHERE word IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL AND dt IS NOT NULL
"""

EVENT_HOUR_AVRO_BUCKETS_SQL = f"""
WITH {VALID_RECORDS_CTE}, b AS (SELECT *, strftime(make_timestamp(secs * 1000000), '%Y/%m/%d/%H') AS bucket FROM v)
SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY seq) - 1 AS BIGINT) AS pos,
       word, count, secs AS time, dt
FROM b
"""

BARE_LAYOUT_AVRO_BUCKETS_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT strftime(make_timestamp(secs * 1000000), '%Y/%m/%d/%H') || '/file-part-00000-0.avro' AS path,
       CAST(count(*) AS BIGINT) AS records
FROM v GROUP BY 1
"""

AVRO_TIME_RANGE_SCAN_SQL = f"""
WITH {VALID_RECORDS_CTE}
SELECT strftime(make_timestamp(secs * 1000000), '%Y/%m/%d/%H') AS bucket, word, count, secs AS time, dt
FROM v WHERE secs >= epoch(TIMESTAMPTZ '2025-06-03 00:00:00+00') AND secs < epoch(TIMESTAMPTZ '2025-06-04 12:00:00+00')
"""

TEXT_ROUND_TRIP_SQL = r"""
SELECT unnest(string_split_regex(CASE WHEN regexp_matches(value, '(\r\n|\n|\r)$')
                                      THEN regexp_replace(value, '(\r\n|\n|\r)$', '') ELSE value END,
                                 '\r\n|\n|\r')) AS line
FROM text_lines WHERE value IS NOT NULL
"""

CSV_EXPORT_SQL = "SELECT line_id, source_id, received_at, value FROM text_lines"

RUNNING_TOKENS_CTE = """
t AS (
  SELECT line_id, received_at, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
  FROM (SELECT line_id, received_at, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM text_lines)
), c AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM t
)"""

RUNNING_COUNT_TEXT_EXPORT_SQL = f"WITH {RUNNING_TOKENS_CTE} SELECT '(' || word || ',' || n || ')' AS line FROM c"

NAMED_RECORD_RUNNING_COUNT_SQL = f"WITH {RUNNING_TOKENS_CTE} SELECT 'WordCount(' || word || ',' || n || ')' AS line FROM c"

RUNNING_COUNT_CLOCK_BUCKETS_SQL = f"""
WITH {RUNNING_TOKENS_CTE}
SELECT strftime(received_at, '%Y-%m-%d--%H') AS bucket, '(' || word || ',' || n || ')' AS line FROM c
"""

RUNNING_COUNT_TWO_HOURLY_ARCHIVES_SQL = f"""
WITH {RUNNING_TOKENS_CTE}, one AS (
  SELECT strftime(received_at, '%Y/%m/%d/%H') AS bucket, '(' || word || ',' || n || ')' AS line FROM c
)
SELECT 1 AS target, bucket, line FROM one UNION ALL SELECT 2 AS target, bucket, line FROM one
"""

PER_SECOND_COUNT_CLOCK_BUCKETS_SQL = """
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d--%H') AS bucket, '(' || word || ',' || count(*) || ')' AS line
FROM (SELECT CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS s,
             unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM text_lines)
GROUP BY s, word
"""

FAN_OUT_WRITE_SQL = f"""
WITH {VALID_RECORDS_CTE}, h AS (
  SELECT word, to_timestamp(floor(secs / 3600) * 3600) AS window_start, CAST(sum(count) AS BIGINT) AS count
  FROM v GROUP BY 1, 2
)
SELECT 1 AS target, * FROM h UNION ALL SELECT 2 AS target, * FROM h
"""

HOURLY_WORD_COUNT_AVRO_ARCHIVE_SQL = f"""
WITH {eventtime.PARSED_LINES_CTE}, h AS (
  SELECT word, CAST(floor(time / 3600) * 3600 AS BIGINT) AS hour, CAST(count(*) AS INTEGER) AS count
  FROM (SELECT time, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM timed WHERE time IS NOT NULL)
  GROUP BY 1, 2
)
SELECT strftime(make_timestamp(hour * 1000000), '%Y/%m/%d/%H') AS bucket, word, count, hour AS time,
       strftime(make_timestamp(hour * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS dt
FROM h
"""

TIMED_RUNNING_COUNT_HOURLY_AVRO_SQL = f"""
WITH {eventtime.PARSED_LINES_CTE}, t AS (
  SELECT line_id, time, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
  FROM (SELECT line_id, time, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM timed WHERE time IS NOT NULL)
)
SELECT strftime(make_timestamp(time * 1000000), '%Y/%m/%d/%H') AS bucket, word, time,
       CAST(row_number() OVER (PARTITION BY word, time ORDER BY line_id, pos) AS INTEGER) AS count,
       strftime(make_timestamp(time * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS dt
FROM t
"""

WATERMARKED_DAILY_COUNT_ARCHIVES_SQL = f"""
WITH {eventtime.ON_TIME_TOKENS_CTE}, k AS (
  SELECT word, time, CAST(count(*) AS BIGINT) AS count FROM tok GROUP BY word, time
), one AS (
  SELECT strftime(make_timestamp(time * 1000000), '%Y/%m/%d/%H') AS bucket, word, time, count,
         'WordCountWithTime(' || word || ',' || count || ',' || time || ','
           || strftime(make_timestamp(time * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z)' AS line
  FROM k
)
SELECT 1 AS target, * FROM one UNION ALL SELECT 2 AS target, * FROM one
"""
