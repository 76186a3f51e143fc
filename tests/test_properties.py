"""Property tests: the last running total of a key equals its grouped sum, whatever the chunking."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidecount.operators.keyed import grouped_sum, running_total

rows_strategy = st.lists(
    st.tuples(st.integers(0, 10_000), st.sampled_from(["a", "b", "c", "hot"]), st.integers(-1000, 1000)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: r[0],
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunks=st.integers(1, 9))
def test_last_running_total_is_the_sum(spark, rows, chunks):
    df = spark.createDataFrame(rows, "seq bigint, key string, v bigint")
    run = running_total(df, ["key"], ["seq"], value="v", out="total", chunks=chunks).collect()
    last = {}
    for r in sorted(run, key=lambda r: r.seq):
        last[r.key] = r.total
    sums = {r.key: r["count"] for r in grouped_sum(df, ["key"], "v").collect()}
    assert last == sums


texts = st.lists(st.text(alphabet="abcxyz é\t\"", min_size=0, max_size=40), min_size=1, max_size=40)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts, max_bytes=st.integers(16, 300), hours=st.integers(1, 3))
def test_bucketing_loses_no_line_and_bounds_parts(spark, values, max_bytes, hours):
    from tidecount.functions.timefmt import format_utc_seconds
    from tidecount.scratch import fresh_path
    from tidecount.sinks.buckets import write_bucketed
    from tidecount.sources.files import list_files, read_bucketed

    rows = [(i, 1_700_000_000 + (i % hours) * 3600, v.replace("\n", " ")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq bigint, t bigint, line string")
    base = fresh_path(spark, "prop-buckets")
    write_bucketed(df, base, format_utc_seconds("t", "yyyy/MM/dd/HH"), ["line"], order=["seq"], max_bytes=max_bytes)
    back = read_bucketed(spark, base, positions=True).collect()
    assert sorted(r.value for r in back) == sorted(r[2] for r in rows)
    longest = max(len(r[2].encode("utf-8")) + 1 for r in rows)
    assert all(size <= max_bytes + longest for _, size in list_files(spark, base))
    for bucket in {r.bucket for r in back}:
        in_bucket = [r.value for r in sorted(back, key=lambda r: r.pos) if r.bucket == bucket]
        assert in_bucket == [v for _, t, v in rows if _bucket_of(t) == bucket]


def _bucket_of(t: int) -> str:
    import datetime

    return datetime.datetime.fromtimestamp(t, datetime.timezone.utc).strftime("%Y/%m/%d/%H")


def _frame_by_hand(reads):
    """Brute-force framing of one connection's reads: join, cut after each LF, drop one CR before it."""
    text = "".join(p for p, _ in reads)
    closed = any(last for _, last in reads)
    pieces = text.split("\n")
    lines = [p[:-1] if p.endswith("\r") else p for p in pieces[:-1]]
    if closed and pieces[-1] != "":
        lines.append(pieces[-1])
    return lines


# Made-up connection text, cut at random points into reads (possibly between CR and LF).
socket_text = st.text(alphabet="ab \r\n", min_size=0, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=socket_text, cuts=st.lists(st.integers(0, 60), max_size=8), closed=st.booleans())
def test_socket_framing_matches_brute_force(spark, text, cuts, closed):
    from datetime import datetime, timedelta

    from tidecount.sources.socket import frame_lines

    bounds = sorted({0, len(text), *[c for c in cuts if c <= len(text)]})
    parts = [text[a:b] for a, b in zip(bounds, bounds[1:])] or [""]
    reads = [(p, closed and i == len(parts) - 1) for i, p in enumerate(parts)]
    t0 = datetime(2025, 6, 2)
    rows = [(i, 7, i, t0 + timedelta(seconds=i), p, last) for i, (p, last) in enumerate(reads)]
    df = spark.createDataFrame(rows, "chunk_id bigint, conn_id bigint, chunk_no int, received_at timestamp, payload string, is_last boolean")
    got = [r.value for r in sorted(frame_lines(df, chunks_per_key=3).collect(), key=lambda r: r.line_no)]
    assert got == _frame_by_hand(reads)


def _raw_split(text: str) -> list[str]:
    """Brute-force raw split: cut the lower-cased text at separator runs, drop trailing empty pieces."""
    import re

    if text == "":
        return [""]
    pieces = re.split(r"[^A-Za-z0-9_]+", text.lower())
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(alphabet="aB9_ -'.,\tÉé", max_size=12), min_size=1, max_size=30))
def test_raw_split_matches_brute_force(spark, values):
    from tidecount.operators.tokenize import explode_tokens
    from tidecount.sources.tables import literal_lines

    df = literal_lines(spark, values)
    got: dict[int, list[str]] = {}
    for r in explode_tokens(df, "value", keep=["seq"], keep_empty=True).orderBy("seq", "pos").collect():
        got.setdefault(r.seq, []).append(r.word)
    assert [got.get(i, []) for i in range(len(values))] == [_raw_split(v) for v in values]
    plain: dict[int, list[str]] = {}
    for r in explode_tokens(df, "value", keep=["seq"]).orderBy("seq", "pos").collect():
        plain.setdefault(r.seq, []).append(r.word)
    assert [plain.get(i, []) for i in range(len(values))] == [[p for p in _raw_split(v) if p] for v in values]
