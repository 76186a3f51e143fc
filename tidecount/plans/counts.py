"""Word counting jobs over the line feed and the document corpus.

Tokens are the lower-cased runs of ASCII letters, digits and ``_``. Counts are 64-bit. Running
counts follow arrival order (``line_id``, then token position) and use the two-level running
total, so a hot word such as ``the`` is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.functions.render import pair_text
from tidecount.functions.timefmt import floor_div
from tidecount.functions.tokens import tokens
from tidecount.operators.keyed import grouped_sum, range_chunk, running_total
from tidecount.operators.tokenize import explode_tokens
from tidecount.plans.common import documents, line_chunk, lines
from tidecount.sinks.text import print_lines
from tidecount.sources.tables import read_table

# Word histogram of a text column in DuckDB: the same ASCII word runs of the lower-cased text.
DOCUMENT_WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(lower(text), '[A-Za-z0-9_]+')) AS word FROM documents)
GROUP BY word
"""

WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
"""

TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM text_lines)
"""

RUNNING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT line_id, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
  FROM (SELECT line_id, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM text_lines)
)
SELECT line_id, pos, word, CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS BIGINT) AS count
FROM t
"""

PER_SOURCE_RUNNING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT line_id, source_id, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
  FROM (SELECT line_id, source_id, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM text_lines)
)
SELECT line_id, pos, source_id, word,
       CAST(row_number() OVER (PARTITION BY source_id, word ORDER BY line_id, pos) AS BIGINT) AS count
FROM t
"""

DOCUMENT_RUNNING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
  FROM (SELECT doc_id, regexp_extract_all(lower(text), '[A-Za-z0-9_]+') AS w FROM documents)
)
SELECT doc_id, pos, word, CAST(row_number() OVER (PARTITION BY word ORDER BY doc_id, pos) AS BIGINT) AS count
FROM t
"""

# The raw split keeps one leading empty piece when the text opens with a separator run, and
# maps an empty text to one empty piece.
TOKENIZE_KEEP_EMPTY_SQL = """
WITH s AS (
  SELECT line_id, lower(value) AS v, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w
  FROM text_lines WHERE value IS NOT NULL
), p AS (
  SELECT line_id,
         CASE WHEN v = '' THEN [''::VARCHAR]
              WHEN len(w) > 0 AND regexp_matches(v, '^[^A-Za-z0-9_]') THEN list_concat([''::VARCHAR], w)
              ELSE w END AS pieces
  FROM s
)
SELECT line_id, CAST(generate_subscripts(pieces, 1) - 1 AS BIGINT) AS pos, unnest(pieces) AS word FROM p
"""

WORD_HISTOGRAM_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({TOKENIZE_KEEP_EMPTY_SQL}) GROUP BY word
"""

DEDUPLICATED_WORD_COUNT_SQL = """
WITH first AS (SELECT origin, line_no, arg_min_null(value, line_id) AS value FROM text_lines GROUP BY origin, line_no)
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM first)
GROUP BY word
"""

SOURCE_HOURLY_VOLUME_SQL = """
SELECT source_id,
       to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values
FROM text_lines GROUP BY 1, 2
"""


def _line_tokens(spark: SparkSession, folder: str, keep=("line_id",), keep_empty: bool = False) -> DataFrame:
    return explode_tokens(lines(spark, folder), "value", keep=list(keep), keep_empty=keep_empty)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of each word over the whole line feed (redelivered lines count again)."""
    words = lines(spark, folder).select(F.explode(tokens("value")).alias("word"))
    return grouped_sum(words, ["word"])


def deduplicated_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals with redelivered lines counted once: each (origin, line_no) keeps its first arrival.

    A redelivery repeats a line under a new ``line_id``; grouping by the line's own identity
    (hash-partitioned, so no single origin lands in one task) removes the repeats before the
    count.
    """
    first = lines(spark, folder).groupBy("origin", "line_no").agg(F.min_by("value", "line_id").alias("value"))
    words = first.select(F.explode(tokens("value")).alias("word"))
    return grouped_sum(words, ["word"])


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word histogram of the document corpus (``documents.text``)."""
    words = documents(spark, folder).select(F.explode(tokens("text")).alias("word"))
    return grouped_sum(words, ["word"])


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every line: ``line_id``, ``pos`` (0-based) and ``word``."""
    return _line_tokens(spark, folder)


def tokenize_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Lines split like a plain regex split, keeping the leading empty piece: ``line_id``, ``pos``, ``word``."""
    return _line_tokens(spark, folder, keep_empty=True)


def word_histogram(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Histogram of raw-split pieces, the empty piece included; every row is printed as ``(word,count)``.

    The result is checkpointed once, then printed by the tasks and returned, so it is computed once.
    """
    raw = explode_tokens(lines(spark, folder), "value", keep=[], keep_empty=True)
    hist = grouped_sum(raw, ["word"]).checkpoint()
    if console:
        print_lines(hist, pair_text("word", "count"))
    return hist


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each token in arrival order, the running total of its word: ``line_id``, ``pos``, ``word``, ``count``."""
    toks = explode_tokens(lines(spark, folder), "value", keep=["line_id"])
    counted = running_total(toks, ["word"], ["line_id", "pos"], chunk=line_chunk(spark, folder))
    return counted.select("line_id", "pos", "word", "count")


def per_source_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word totals kept separately per source: ``line_id``, ``pos``, ``source_id``, ``word``, ``count``."""
    toks = explode_tokens(lines(spark, folder), "value", keep=["line_id", "source_id"])
    counted = running_total(toks, ["source_id", "word"], ["line_id", "pos"], chunk=line_chunk(spark, folder))
    return counted.select("line_id", "pos", "source_id", "word", "count")


def document_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of each word over the corpus in (``doc_id``, position) order."""
    docs = documents(spark, folder)
    toks = explode_tokens(docs, "text", keep=["doc_id"])
    chunk = range_chunk(read_table(spark, folder, "documents"), "doc_id")
    counted = running_total(toks, ["word"], ["doc_id", "pos"], chunk=chunk)
    return counted.select("doc_id", "pos", "word", "count")


def source_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, UTF-8 bytes and null values received per source and processing-time hour."""
    feed = lines(spark, folder)
    hour = F.timestamp_seconds(floor_div(F.unix_seconds("received_at"), 3600) * 3600)
    return feed.groupBy("source_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
