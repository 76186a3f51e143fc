"""What the words of the feed say about each other and about their sources: phrases, an index of lines, and a check of reported counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.tokens import tokens
from tidecount.plans.common import lines, records
from tidecount.scratch import fresh_path
from tidecount.sources.tables import partitions_for, read_table

WORD_PAIR_LIFT_SQL = """
WITH w AS (SELECT regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM text_lines),
p AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM w WHERE len(w) > 1),
c AS (SELECT first, second, count(*) AS count FROM p GROUP BY 1, 2)
SELECT first, second, count, CAST(count AS DOUBLE) * (SELECT count(*) FROM p)
  / (CAST(sum(count) OVER (PARTITION BY first) AS DOUBLE) * CAST(sum(count) OVER (PARTITION BY second) AS DOUBLE)) AS lift
FROM c
"""

REPORTED_COUNT_DIFFERENCES_SQL = """
WITH l AS (SELECT source_id, value FROM text_lines QUALIFY row_number() OVER (PARTITION BY origin, line_no ORDER BY line_id) = 1),
r AS (SELECT source_id, word, count FROM timed_counts WHERE word IS NOT NULL AND count IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1),
t AS (
  SELECT source_id, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word, 0 AS reported, 1 AS counted FROM l
  UNION ALL SELECT source_id, unnest(regexp_extract_all(lower(word), '[A-Za-z0-9_]+')), count, 0 FROM r
)
SELECT source_id, word, CAST(sum(reported) AS BIGINT) AS reported, CAST(sum(counted) AS BIGINT) AS counted, CAST(sum(reported) - sum(counted) AS BIGINT) AS difference
FROM t GROUP BY 1, 2
"""

WORD_INDEX_SQL = """
SELECT word, origin, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT origin, line_no, unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM text_lines) GROUP BY 1, 2
"""


def word_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words of a line, and how much more often than by chance they meet: (first, second, count, lift).

    Pairs are counted once; how often a word begins or ends a pair is added up from these counts.
    """
    words = lines(spark, folder).select(tokens("value").alias("w")).where(F.size("w") > 1)
    pair = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second"))
    counted = words.select(F.inline(pair)).toDF("first", "second").groupBy("first", "second").agg(F.count("*").alias("count")).checkpoint()
    pairs = counted.agg(F.sum("count")).first()[0] or 0
    begins, ends = (counted.groupBy(x).agg(F.sum("count").cast("double").alias(f"of_{x}")) for x in ("first", "second"))
    lift = F.col("count").cast("double") * F.lit(pairs) / (F.col("of_first") * F.col("of_second"))
    return counted.join(begins, "first").join(ends, "second").select("first", "second", "count", lift.alias("lift"))


def reported_count_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and word, the count its records report, the count in its lines, and the difference.

    Lines and records that were delivered again count once; of two versions of a line, the first to arrive does.
    """
    first = F.min_by(F.struct("source_id", "value"), "line_id").alias("line")
    once = lines(spark, folder).groupBy("origin", "line_no").agg(first).select("line.*")
    counted = once.select("source_id", F.explode(tokens("value")).alias("word")).groupBy("source_id", "word").agg(F.count("*").alias("counted"))
    sent = records(spark, folder).where("word IS NOT NULL AND count IS NOT NULL").select("seq", "source_id", "word", "count").dropDuplicates(["seq"])
    reported = sent.select("source_id", F.explode(tokens("word")).alias("word"), F.col("count").cast("long").alias("reported")).withColumn("counted", F.lit(0).cast("long"))
    both = reported.unionByName(counted.withColumn("reported", F.lit(0).cast("long"))).groupBy("source_id", "word").agg(F.sum("reported").alias("reported"), F.sum("counted").alias("counted"))
    return both.withColumn("difference", F.col("reported") - F.col("counted"))


def write_word_index(feed: DataFrame, path: str) -> None:
    """Write which lines of each origin hold each word, in the order of words, so that a look-up skips all other files.

    Deliveries of a line are brought together before it is cut into words. More lines make more partitions, not larger ones.
    """
    n = partitions_for(feed)
    held = feed.select("origin", "line_no", "value").repartition(n, "origin", "line_no")
    held = held.select("origin", "line_no", F.explode(F.array_distinct(tokens("value"))).alias("word")).distinct()
    listed = held.repartitionByRange(n, "word", "origin").groupBy("word", "origin").agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    listed.sortWithinPartitions("word", "origin").write.parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The lines that hold ``word`` in any case: (word, origin, line_nos)."""
    return spark.read.parquet(path).where(F.col("word") == word.lower())


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the whole feed, written and read back."""
    path = fresh_path(spark, "word-index")
    write_word_index(read_table(spark, folder, "text_lines"), path)
    return spark.read.parquet(path)
