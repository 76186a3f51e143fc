"""Bucketed archives: records routed to directories named by a time bucket, in size-bounded part files.

Spark's writer names directories ``key=value``. Archives here use bare paths such as
``2017/04/27/01/file-part-00000-0.avro``, so a write runs in two steps:

1. **Stage.** Every record gets its bucket path and a part index. The part index comes from a
   running total of record sizes per bucket in arrival order
   (:func:`tidecount.operators.keyed.running_total`, which spreads a hot bucket over many
   tasks): a record starts part ``k`` when the bytes before it in its bucket lie in
   ``[k * max_bytes, (k + 1) * max_bytes)``, so no part exceeds the bound by more than its
   last record. Rows are hash-partitioned by (bucket, part), so each part is one file written
   by one task, sorted in arrival order, and Spark's commit protocol publishes the staged files
   only once the whole job has succeeded.
2. **Publish.** Each staged file is renamed to ``<base>/<bucket>/file-part-<part>-<k>.<ext>``.
   Names depend only on the data, so a repeated publish finds the files of the earlier attempt and
   keeps them, and the staging folder (made by this run) is removed afterwards.

Renames are metadata operations on HDFS and copies on object stores; one rename per part file.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.timefmt import floor_div
from tidecount.operators.keyed import running_total, sized_broadcast
from tidecount.sources.files import AVRO, hadoop_path, list_files

MIB = 1024 * 1024

# Part-file size bounds of the archive jobs.
PART_BYTES_PROCESSING_TIME = 128 * MIB
PART_BYTES_DEFAULT = 400 * MIB

# Bytes of records that a task sorts and writes, as long as no part is larger.
BYTES_PER_TASK = 32 * MIB

_STAGED = re.compile(r"_bucket=([^/]*)/_part=(\d+)/part-(\d+)-[^/]*?\.c(\d+)[^/]*$")


def with_parts(
    df: DataFrame,
    bucket: Column,
    row_bytes: Column,
    order: Sequence[str],
    max_bytes: int,
    chunks: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``_bucket`` and ``_part``: the bucket path and the size-bounded part index of each row.

    Also returns how many tasks should write the rows: more for larger archives, so that no task sorts ever more parts. One aggregate finds the buckets larger than the bound (at most total size / bound of
    them). When there are none, every bucket is one part; otherwise only rows of those buckets
    go through the running size total.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_bytes", row_bytes.cast("bigint"))
    sizes = rows.groupBy("_bucket").agg(F.sum("_bytes").alias("_bucket_bytes"))
    total, largest = sizes.agg(F.sum("_bucket_bytes"), F.max("_bucket_bytes")).first()
    tasks = -(-(total or 0) // BYTES_PER_TASK)
    if (largest or 0) <= max_bytes:
        return rows.withColumn("_part", F.lit(0).cast("bigint")).drop("_bytes"), tasks
    big = sizes.filter(F.col("_bucket_bytes") > max_bytes).select("_bucket", F.lit(True).alias("_big"))
    marked = rows.join(sized_broadcast(big), on="_bucket", how="left")
    small = marked.filter(F.col("_big").isNull()).withColumn("_part", F.lit(0).cast("bigint"))
    large = marked.filter(F.col("_big").isNotNull())
    large = running_total(large, ["_bucket"], order, value="_bytes", out="_upto", chunks=chunks)
    large = large.withColumn("_part", floor_div(F.col("_upto") - F.col("_bytes"), max_bytes)).drop("_upto")
    return small.unionByName(large).drop("_bytes", "_big"), tasks


def stage_and_publish(
    spark: SparkSession,
    parted: DataFrame,
    data_cols: Sequence[str],
    base: str,
    fmt: str,
    order: Sequence[str],
    ext: str,
    options: dict[str, str] | None = None,
    prefix: str = "file-part",
    batch_id: int | None = None,
    run: str | None = None,
    tasks: int = 0,
) -> list[str]:
    """Write rows carrying ``_bucket`` and ``_part`` as ``<base>/<bucket>/<prefix>-<part>-<k>.<ext>``.

    Returns the published paths. Fails if ``base`` already exists, unless an earlier attempt of the
    same ``run`` made it (see :func:`begin_archive`) or ``batch_id`` is given: then the archive grows
    by one micro-batch, whose files are named ``<prefix>-<batch_id>-<part>-<k>`` so that a repeated
    batch finds its own files. ``tasks`` is how many tasks write them, if more than the session's shuffle partitions.
    """
    if batch_id is None:
        begin_archive(spark, base, run)
    else:
        prefix = f"{prefix}-{batch_id}"
    staging = f"{base.rstrip('/')}.staging-{uuid.uuid4().hex}"
    few = tasks <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = (
        parted.repartition(*([] if few else [tasks]), "_bucket", "_part")
        .sortWithinPartitions("_bucket", "_part", *order)
        .select(*data_cols, "_bucket", "_part")
        .write.mode("errorifexists")
        .partitionBy("_bucket", "_part")
    )
    out = out.format(AVRO if fmt == "avro" else fmt)
    for k, v in (options or {}).items():
        out = out.option(k, v)
    out.save(staging)
    return publish(spark, staging, base, ext, prefix)


def begin_archive(spark: SparkSession, base: str, run: str | None = None) -> None:
    """Claim ``base`` for a new archive; fail if it exists, unless the same ``run`` has claimed it before.

    The name of a run stands for its input and settings. An attempt that was stopped can then be repeated: it keeps the
    files already published and adds those that are missing. The claim is an empty file ``<base>.run-<run>``.
    """
    path, fs = hadoop_path(spark, base)
    claim = None if run is None else hadoop_path(spark, f"{base.rstrip('/')}.run-{run}")[0]
    if claim is not None and fs.exists(claim):
        return
    if fs.exists(path):
        raise FileExistsError(base)
    if claim is not None:
        fs.create(claim).close()


def publish(
    spark: SparkSession, staging: str, base: str, ext: str, prefix: str = "file-part", threads: int = 16
) -> list[str]:
    """Rename staged ``_bucket=<b>/_part=<p>`` files into the bare layout, then drop the staging folder.

    Renames run from a small pool of driver threads (on object stores a rename is a copy). A
    target left by an earlier attempt of the same write is complete, since it appeared by a
    rename, and is kept; so a retry never leaves two copies of a part.
    """
    moves: list[tuple[str, str]] = []
    for path, _size in sorted(list_files(spark, staging)):
        m = _STAGED.search(path)
        if not m:
            raise ValueError(f"{path} was staged under a name that has no place in the archive")
        bucket = unquote(m.group(1)).strip("/")
        part, counter = int(m.group(2)), int(m.group(4))
        moves.append((path, f"{base.rstrip('/')}/{bucket}/{prefix}-{part:05d}-{counter}.{ext}"))
    published = rename_all(spark, moves, threads)
    folder, fs = hadoop_path(spark, staging)
    fs.delete(folder, True)
    return published


def rename_all(spark: SparkSession, moves: Sequence[tuple[str, str]], threads: int = 16) -> list[str]:
    """Give each staged file its target path, many at a time; a target that exists is kept. Return the targets.

    All files lie on one file system. Checksum files of a local one stay behind in the staging folder, to go with it.
    """
    if not moves:
        return []
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    _, fs = hadoop_path(spark, moves[0][1])
    if fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()

    def make_folder(folder: str) -> None:
        fs.mkdirs(path_cls(folder))

    def move(item: tuple[str, str]) -> str:
        src, target = item
        dst = path_cls(target)
        if not fs.exists(dst) and not fs.rename(path_cls(src), dst):
            raise OSError(f"could not publish {src} as {target}")
        return target

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(make_folder, sorted({target.rpartition("/")[0] for _, target in moves})))
        return list(pool.map(move, moves))


def write_once(rows: DataFrame, folder: str, name: str, *parts: str) -> None:
    """Write ``rows`` as Parquet to ``<folder>/<name>``, or keep what an earlier attempt has completed there.

    With ``parts``, rows that differ in these columns go to folders of their own.
    """
    target, fs = hadoop_path(rows.sparkSession, f"{folder}/{name}")
    if fs.exists(target):
        return
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"  # readers of the folder skip such names
    rows.write.partitionBy(*parts).parquet(draft)
    if not fs.rename(hadoop_path(rows.sparkSession, draft)[0], target):
        raise OSError(f"could not publish {draft} as {name}")


def write_bucketed(
    df: DataFrame,
    base: str,
    bucket: Column,
    data_cols: Sequence[str],
    order: Sequence[str],
    fmt: str = "text",
    max_bytes: int = PART_BYTES_DEFAULT,
    row_bytes: Column | None = None,
    options: dict[str, str] | None = None,
    ext: str | None = None,
    batch_id: int | None = None,
    run: str | None = None,
) -> list[str]:
    """Write ``data_cols`` of ``df`` into a bare bucketed archive under ``base``; return the file paths.

    ``order`` is the arrival order kept inside each part file; ``row_bytes`` estimates a row's
    stored size for rolling (default: UTF-8 length of the single text column plus its line
    break). Text archives take exactly one string column. With the name of a ``run``, an attempt that
    was stopped can be repeated.
    """
    if row_bytes is None:
        row_bytes = F.octet_length(F.col(data_cols[0])) + 1
    parted, tasks = with_parts(df, bucket, row_bytes, order, max_bytes)
    ext = ext or ("avro" if fmt == "avro" else "txt" if fmt == "text" else fmt)
    return stage_and_publish(df.sparkSession, parted, data_cols, base, fmt, order, ext, options, batch_id=batch_id, run=run, tasks=tasks)
