"""File scans that keep each record's file and position, plus file-system helpers.

Spark splits large files into several input splits, and one task reads a split's records in
order. Positions are assigned without gathering a file into one task: every split counts its
records, a small window over the splits of each file gives each split the number of records
before it, and each record adds its position inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop ``Path`` object and its file system, for listing, renaming and deleting."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return p, fs


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (with scheme), as Spark reports it in ``_metadata``."""
    p, fs = hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """All visible files under ``path``, recursively, as (qualified path, length in bytes).

    Spark lists them (file contents are not read); the driver receives one row per file, so
    this costs one round trip however many files there are.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    return [(r.path, int(r.length)) for r in listing.collect()]


def _tag_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )


def with_file_positions(tagged: DataFrame, out: str = "_pos_in_file") -> DataFrame:
    """Add ``out``, the 0-based position of each record in its file, to rows tagged by :func:`_tag_rows`."""
    splits = tagged.groupBy("_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = tagged.join(splits, on=["_file", "_split"], how="inner")
    return joined.withColumn(out, (F.col("_before") + F.col("_row") - F.col("_first")).cast("bigint")).drop(
        "_split", "_row", "_first", "_before"
    )


def relative_name(spark: SparkSession, base: str, file_col: str = "_file"):
    """Column with the file path relative to ``base`` (no leading slash)."""
    prefix = qualified(spark, base).rstrip("/") + "/"
    c = F.url_decode(F.replace(F.col(file_col), F.lit("+"), F.lit("%2B")))  # Spark gives paths in URL form
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def read_text_lines(spark: SparkSession, path: str, relative: bool = True) -> DataFrame:
    """Every line of every file under ``path``: ``path`` (file), ``line_no`` (1-based) and ``value``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; text after the last terminator is a line too. With
    ``relative`` the file is named relative to ``path``.
    """
    raw = _tag_rows(spark.read.option("recursiveFileLookup", "true").text(path))
    lines = with_file_positions(raw)
    name = relative_name(spark, path) if relative else F.col("_file")
    return lines.select(name.alias("path"), (F.col("_pos_in_file") + 1).alias("line_no"), "value")


def read_bucketed(
    spark: SparkSession,
    base: str,
    fmt: str = "text",
    schema: str | None = None,
    paths: list[str] | None = None,
    positions: bool = False,
) -> DataFrame:
    """Records of a bare bucketed archive with ``bucket`` (directory relative to ``base``) and ``file``.

    ``paths`` restricts the scan to the given bucket directories (partition pruning for bare
    layouts). With ``positions``, adds ``pos``: the record's 0-based position in its bucket when
    files are taken in name order and records in file order.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if fmt == "avro":
        reader = reader.format(AVRO)
        if schema:
            reader = reader.option("avroSchema", schema)
    else:
        reader = reader.format(fmt)
    targets = paths if paths is not None else [base]
    if not targets:
        raise ValueError("no bucket directories to read")
    df = _tag_rows(reader.load(targets))
    rel = relative_name(spark, base)
    dir_part = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
    file_part = F.regexp_extract(rel, r"([^/]*)$", 1)
    if not positions:
        return df.withColumn("bucket", dir_part).withColumn("file", file_part).drop("_file", "_split", "_row")
    df = with_file_positions(df)
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_records")).withColumn("bucket", dir_part)
    earlier = Window.partitionBy("bucket").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", "bucket", F.coalesce(F.sum("_records").over(earlier), F.lit(0)).alias("_offset"))
    out = df.join(files, on="_file", how="inner")
    return out.withColumn("pos", F.col("_offset") + F.col("_pos_in_file")).withColumn("file", file_part).drop(
        "_file", "_offset", "_pos_in_file"
    )
