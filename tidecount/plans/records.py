"""Jobs over word/count records bound for the archive (``timed_counts``).

Records arrive in ``seq`` order; a repeated ``seq`` is a redelivery of the same record. Counts
are summed in 64 bits, so totals beyond 32 bits do not wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.render import json_text, named_text, pair_text
from tidecount.operators.keyed import merge_first, running_total
from tidecount.operators.validate import split_valid, with_validity
from tidecount.plans.common import record_chunk, records
from tidecount.scratch import fresh_path
from tidecount.sinks import avro as avro_sink

RECORD_TEXT_FORMS_SQL = """
SELECT seq,
       '(' || coalesce(word, 'null') || ',' || coalesce(CAST(count AS VARCHAR), 'null') || ')' AS pair,
       'WordCount(' || coalesce(word, 'null') || ',' || coalesce(CAST(count AS VARCHAR), 'null') || ')' AS named
FROM timed_counts
"""

MERGE_TIMED_COUNTS_SQL = """
SELECT word, CAST(sum(count) AS BIGINT) AS count, arg_min_null(time, seq) AS time, arg_min_null(dt, seq) AS dt
FROM timed_counts WHERE word IS NOT NULL AND count IS NOT NULL GROUP BY word
"""

RUNNING_COUNT_BY_WORD_AND_TIME_SQL = """
WITH v AS (SELECT * FROM timed_counts WHERE word IS NOT NULL AND time IS NOT NULL AND count IS NOT NULL)
SELECT seq, word, time,
       CAST(sum(count) OVER (PARTITION BY word, time ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count,
       first_value(dt) OVER (PARTITION BY word, time ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS dt,
       first_value(source_id) OVER (PARTITION BY word, time ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS source_id
FROM v
"""

VALIDATE_TIMED_RECORDS_SQL = """
SELECT DISTINCT seq,
       word IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL AND dt IS NOT NULL AS valid,
       CASE WHEN word IS NULL THEN 'word' WHEN count IS NULL THEN 'count'
            WHEN time IS NULL THEN 'time' WHEN dt IS NULL THEN 'dt' END AS reason
FROM timed_counts
"""

ARCHIVE_FIELD_ORDER = ("word", "count", "time", "dt")


def record_text_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each record as ``(word,count)``, ``WordCount(word,count)`` and a compact JSON object."""
    recs = records(spark, folder)
    return recs.select(
        "seq",
        pair_text("word", "count").alias("pair"),
        named_text("word", "count").alias("named"),
        json_text([(c, c) for c in ARCHIVE_FIELD_ORDER]).alias("json"),
    )


def merge_timed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: the 64-bit sum of its counts, and ``time`` and ``dt`` of its record with least ``seq``."""
    recs = records(spark, folder).filter(F.col("word").isNotNull() & F.col("count").isNotNull())
    return merge_first(recs, ["word"], "count", "seq", ["time", "dt"])


def running_count_by_word_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of counts keyed by (word, time) in ``seq`` order; ``dt`` and ``source_id`` from the key's first record."""
    recs = records(spark, folder).filter(
        F.col("word").isNotNull() & F.col("time").isNotNull() & F.col("count").isNotNull()
    )
    run = running_total(
        recs, ["word", "time"], ["seq"], value="count", out="_total", carry=["dt", "source_id"],
        chunk=record_chunk(spark, folder),
    )
    return run.select("seq", "word", "time", F.col("_total").alias("count"), "dt", "source_id")


def validate_timed_records(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Per record (``seq``): whether it fits the archive's required schema, else its first null field.

    Valid records are written to an Avro archive with the required schema and invalid ones,
    unchanged, to a Parquet quarantine beside it (``archive`` defaults to a fresh folder).
    ``dt`` is free text and is not judged.
    """
    recs = records(spark, folder)
    good, bad = split_valid(recs, ARCHIVE_FIELD_ORDER)
    archive = archive or fresh_path(spark, "validated-archive")
    avro_sink.write_avro(avro_sink.archive_records(good.sortWithinPartitions("seq")), archive)
    bad.write.mode("errorifexists").parquet(f"{archive}.quarantine")
    checked = with_validity(recs, ARCHIVE_FIELD_ORDER)
    return checked.dropDuplicates(["seq"]).select("seq", "valid", "reason")
