"""Live socket jobs against a plain replay of the reads; the connections are made up for the test."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tidecount.sinks.versioned import VersionedTable
from tidecount.sources.files import read_bucketed
from tidecount.streaming import sockets

START = datetime(2025, 6, 2, 9, 59, 50, tzinfo=timezone.utc)
SCHEMA = "chunk_id long, conn_id long, chunk_no int, received_at timestamp, payload string, is_last boolean"


def reads(seed):
    """Texts of five connections cut anywhere, also inside line ends, and mixed in time."""
    rnd = random.Random(seed)
    waiting = {}
    for conn in range(5):
        text = "".join(rnd.choice(["a b", "B", "é c", "", "x_1", " "]) + rnd.choice(["\n", "\r\n", "\r", " "]) for _ in range(30)) + rnd.choice(["tail", "", "\r"])
        cuts = sorted(rnd.choices(range(len(text) + 1), k=12))
        waiting[conn] = [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)], strict=True)]
    sent, out = Counter(), []
    while waiting:
        conn = rnd.choice(list(waiting))
        payload = waiting[conn].pop(0)
        last = not waiting[conn]
        out.append((len(out), conn, sent[conn], START + timedelta(seconds=len(out) // 4), payload, last and conn < 3))
        sent[conn] += 1
        if last:
            del waiting[conn]
    return out


def tokens(rows):
    """(time, word) in the order in which lines are completed."""
    held = dict.fromkeys(range(5), "")
    for _, conn, _, clock, payload, last in rows:
        *done, held[conn] = (held[conn] + payload).split("\n")
        if last:
            done.append(held[conn])
        for line in done:
            yield from ((clock, word) for word in re.findall("[a-z0-9_]+", line.lower()))


def stream(spark, tmp_path, rows, cuts):
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        spark.createDataFrame(rows[low:high], SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/reads/{i:03d}")
        time.sleep(0.02)
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/reads/*")


def lines_of(spark, base):
    return sorted((r.bucket, r.value) for r in read_bucketed(spark, base).collect())


def test_running_counts_in_two_archives_after_a_stop(spark, tmp_path, monkeypatch):
    rows = reads(1)
    live, bases = stream(spark, tmp_path, rows, [3, 40]), [f"{tmp_path}/one", f"{tmp_path}/two"]
    totals = sockets.word_totals_table(spark, f"{tmp_path}/totals")
    run = lambda: sockets.archive_running_counts(live, bases, totals, f"{tmp_path}/checkpoint", console=False)
    apply = VersionedTable.apply

    def stops(self, load, *rest):
        if load == 1:
            raise RuntimeError("stopped on purpose, after the archives were written")
        return apply(self, load, *rest)

    monkeypatch.setattr(VersionedTable, "apply", stops)
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    monkeypatch.setattr(VersionedTable, "apply", apply)
    run()
    seen, want = Counter(), []
    for clock, word in tokens(rows):
        seen[word] += 1
        want.append((clock.strftime("%Y/%m/%d/%H"), f"({word},{seen[word]})"))
    assert len(seen) == 4 and len({bucket for bucket, _ in want}) == 2
    assert lines_of(spark, bases[0]) == lines_of(spark, bases[1]) == sorted(want)


def test_seconds_are_never_split(spark, tmp_path):
    rows = reads(2)
    live = stream(spark, tmp_path, rows, [1, 2, 30])
    pending = sockets.open_seconds_table(spark, f"{tmp_path}/open")
    for end in (False, True, True):  # the last run finds nothing left
        sockets.archive_second_counts(live, f"{tmp_path}/seconds", pending, f"{tmp_path}/checkpoint", end)
    want = [(clock.strftime("%Y-%m-%d--%H"), f"({word},{n})") for (clock, word), n in Counter(tokens(rows)).items()]
    assert lines_of(spark, f"{tmp_path}/seconds") == sorted(want)
