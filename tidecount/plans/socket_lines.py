"""Jobs over raw socket reads: line framing and the running word count of a socket feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecount.functions.render import pair_text
from tidecount.operators.keyed import range_chunk, running_total
from tidecount.operators.tokenize import explode_tokens
from tidecount.sinks.text import print_lines
from tidecount.sources.socket import frame_lines
from tidecount.sources.tables import read_table

# Line framing in DuckDB: each connection's text joined in read order and cut at line feeds; a
# line is stamped with the read that holds its line feed.
SOCKET_LINES_CTE = r"""
c AS (
  SELECT conn_id, chunk_no, received_at, is_last, payload,
         CAST(length(payload) - length(replace(payload, chr(10), '')) AS BIGINT) AS nl
  FROM socket_chunks
), cs AS (
  SELECT *, coalesce(sum(nl) OVER (PARTITION BY conn_id ORDER BY chunk_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM c
), conn AS (
  SELECT conn_id, string_agg(payload, '' ORDER BY chunk_no) AS txt, sum(nl) AS total,
         max(received_at) FILTER (WHERE is_last) AS closed_at
  FROM c GROUP BY conn_id
), parts AS (
  SELECT conn_id, total, closed_at, unnest(string_split(txt, chr(10))) AS piece,
         CAST(generate_subscripts(string_split(txt, chr(10)), 1) - 1 AS BIGINT) AS idx
  FROM conn
), framed AS (
  SELECT p.conn_id, p.idx AS line_no,
         CASE WHEN p.idx < p.total THEN regexp_replace(p.piece, '\r$', '') ELSE p.piece END AS value,
         CASE WHEN p.idx < p.total THEN cs.received_at ELSE p.closed_at END AS received_at
  FROM parts p LEFT JOIN cs ON cs.conn_id = p.conn_id AND p.idx >= cs.before AND p.idx < cs.before + cs.nl
  WHERE p.idx < p.total OR (p.closed_at IS NOT NULL AND p.piece <> '')
)"""

SOCKET_LINE_FRAMING_SQL = f"""
WITH {SOCKET_LINES_CTE}
SELECT conn_id, line_no, value, received_at FROM framed
"""

SOCKET_RUNNING_WORD_COUNT_SQL = f"""
WITH {SOCKET_LINES_CTE}, t AS (
  SELECT conn_id, line_no, received_at, CAST(generate_subscripts(w, 1) - 1 AS BIGINT) AS pos, unnest(w) AS word
  FROM (SELECT *, regexp_extract_all(lower(value), '[A-Za-z0-9_]+') AS w FROM framed)
)
SELECT conn_id, line_no, pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY received_at, conn_id, line_no, pos) AS BIGINT) AS count
FROM t
"""


def socket_line_framing(spark: SparkSession, folder: str) -> DataFrame:
    """Raw socket reads reassembled into lines: ``conn_id``, ``line_no``, ``value``, ``received_at``."""
    return frame_lines(read_table(spark, folder, "socket_chunks"))


def socket_running_word_count(spark: SparkSession, folder: str, console: bool = True) -> DataFrame:
    """Socket reads framed into lines, tokenized, and each word's running count per token.

    Arrival order is the time of the read completing a line, then connection, line and token
    position. Every row is printed as ``(word,count)`` by the task holding it.
    """
    reads = read_table(spark, folder, "socket_chunks")
    toks = explode_tokens(frame_lines(reads), "value", keep=["conn_id", "line_no", "received_at"])
    order = ["received_at", "conn_id", "line_no", "pos"]
    counted = running_total(toks, ["word"], order, chunk=range_chunk(reads, "received_at"))
    out = counted.select("conn_id", "line_no", "pos", "word", "count")
    if console:
        out = out.checkpoint()
        print_lines(out, pair_text("word", "count"))
    return out
