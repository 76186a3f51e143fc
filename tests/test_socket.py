"""Socket read framing on hand-made reads: lines across reads, CR LF split across reads, open connections."""

from __future__ import annotations

from datetime import datetime, timedelta

from tidecount.sources.socket import frame_lines

T0 = datetime(2025, 6, 2, 10, 0, 0)


def at(i: int) -> datetime:
    return T0 + timedelta(seconds=i)


def _chunks(spark, rows):
    data = [(i, conn, n, T0 + timedelta(seconds=i), payload, last) for i, (conn, n, payload, last) in enumerate(rows)]
    return spark.createDataFrame(data, "chunk_id bigint, conn_id bigint, chunk_no int, received_at timestamp, payload string, is_last boolean")


def test_framing(spark):
    # Made-up socket reads: line breaks inside and across reads, a CR LF split between reads,
    # an empty read, a closed connection with a final unterminated line, and one never closed.
    rows = [
        (1, 0, "hel", False),
        (2, 0, "open a\nopen tail", False),
        (1, 1, "lo\r", False),
        (1, 2, "\nsecond\n\nthi", False),
        (1, 3, "", False),
        (1, 4, "rd\r\nlast", True),
        (3, 0, "only\r\n", True),
    ]
    got = sorted((r.conn_id, r.line_no, r.value, r.received_at) for r in frame_lines(_chunks(spark, rows), chunks_per_key=2).collect())
    assert got == sorted([
        (1, 0, "hello", at(3)),
        (1, 1, "second", at(3)),
        (1, 2, "", at(3)),
        (1, 3, "third", at(5)),
        (1, 4, "last", at(5)),
        (2, 0, "open a", at(1)),
        (3, 0, "only", at(6)),
    ])
