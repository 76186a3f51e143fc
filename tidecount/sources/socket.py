"""Line framing of raw socket reads, and the live socket source.

A socket delivers text in arbitrary reads: a line may span reads, and a read may end between
``\\r`` and ``\\n``. :func:`frame_lines` rebuilds the lines of each connection without
concatenating a connection's text in one place:

* each read is cut at its ``\\n`` characters into a head (text before the first one), complete
  inner lines, and a tail (text after the last one); a read with no ``\\n`` is one pass-through
  piece;
* running totals per connection, over reads in order (two-level, see
  :func:`tidecount.operators.keyed.running_total`), give every read the number of line breaks
  before it; that numbers the lines and groups the pieces of lines that span reads;
* only the pieces of one spanning line are gathered, to build that one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.operators.keyed import running_total


def _drop_cr(line):
    return F.regexp_replace(line, r"\r\z", "")


def frame_lines(
    chunks: DataFrame,
    conn: str = "conn_id",
    seq: str = "chunk_no",
    payload: str = "payload",
    received: str = "received_at",
    closed: str = "is_last",
    chunks_per_key: int | None = None,
) -> DataFrame:
    """One row per line: ``conn_id``, ``line_no`` (0-based in the connection), ``value``, ``received_at``.

    Lines are cut after each ``\\n``, dropping one ``\\r`` right before it. A closed connection
    (one with a ``closed`` read) also yields its final unterminated text when non-empty, stamped
    with the closing read's time; an open connection's unterminated tail yields nothing.
    ``received_at`` is the time of the read that completes the line.
    """
    reads = chunks.select(
        F.col(conn).alias("conn_id"),
        F.col(seq).cast("bigint").alias("chunk_no"),
        F.col(received).alias("received_at"),
        F.split(F.coalesce(F.col(payload), F.lit("")), "\n", -1).alias("parts"),
        F.col(closed).alias("is_last"),
    ).withColumn("breaks", (F.size("parts") - 1).cast("bigint"))
    reads = reads.withColumn("has_break", (F.col("breaks") > 0).cast("bigint"))

    counted = running_total(
        reads, ["conn_id"], ["chunk_no"], value=["breaks", "has_break"], out=["_breaks_incl", "_seg_incl"],
        chunks=chunks_per_key,
    )
    counted = counted.withColumn("breaks_before", F.col("_breaks_incl") - F.col("breaks")).withColumn(
        "seg", F.col("_seg_incl") - F.col("has_break")
    )
    counted = counted.drop("_breaks_incl", "_seg_incl")

    n = F.size("parts")
    # Pieces of lines that may span reads, keyed by (connection, group).
    heads = counted.filter(F.col("breaks") > 0).select(
        "conn_id", F.col("seg").alias("grp"), "chunk_no", F.element_at("parts", 1).alias("piece"),
        F.lit(True).alias("is_head"), "received_at", F.col("breaks_before").alias("line_no"),
    )
    tails = counted.filter(F.col("breaks") > 0).select(
        "conn_id", (F.col("seg") + 1).alias("grp"), "chunk_no", F.element_at("parts", -1).alias("piece"),
        F.lit(False).alias("is_head"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    passing = counted.filter(F.col("breaks") == 0).select(
        "conn_id", F.col("seg").alias("grp"), "chunk_no", F.element_at("parts", 1).alias("piece"),
        F.lit(False).alias("is_head"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    pieces = heads.unionByName(tails).unionByName(passing)
    groups = pieces.groupBy("conn_id", "grp").agg(
        F.array_sort(F.collect_list(F.struct("chunk_no", "piece"))).alias("_pieces"),
        F.max(F.col("is_head").cast("int")).alias("_has_head"),
        F.max("received_at").alias("received_at"),
        F.max("line_no").alias("line_no"),
    )
    groups = groups.withColumn("value", F.concat_ws("", F.transform("_pieces", lambda x: x["piece"])))
    spanning = groups.filter(F.col("_has_head") == 1).select(
        "conn_id", "line_no", _drop_cr(F.col("value")).alias("value"), "received_at"
    )

    # Final unterminated text of closed connections.
    conns = counted.groupBy("conn_id").agg(
        F.sum("breaks").alias("_total_breaks"),
        F.max(F.when(F.col("is_last"), F.col("received_at"))).alias("_closed_at"),
        F.sum("has_break").alias("_segs"),
    )
    last = (
        groups.filter(F.col("_has_head") == 0)
        .join(conns, on="conn_id", how="inner")
        .filter((F.col("grp") == F.col("_segs")) & F.col("_closed_at").isNotNull() & (F.col("value") != F.lit("")))
        .select("conn_id", F.col("_total_breaks").alias("line_no"), "value", F.col("_closed_at").alias("received_at"))
    )

    inner = counted.filter(F.col("breaks") > 1).select(
        "conn_id", "breaks_before", "received_at", F.posexplode(F.slice("parts", 2, n - 2)).alias("_i", "_line")
    ).select(
        "conn_id", (F.col("breaks_before") + 1 + F.col("_i")).alias("line_no"), _drop_cr(F.col("_line")).alias("value"),
        "received_at",
    )
    return spanning.unionByName(inner).unionByName(last).select(
        "conn_id", F.col("line_no").cast("bigint").alias("line_no"), "value", "received_at"
    )


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live lines from a TCP server (``value``), for jobs fed by a socket; not replayable on failure.

    Prefer a file or message-queue source in production: the socket source cannot restart from
    a checkpoint.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
