"""Folds in order, word sessions, sealed hours and merged archive files; all rows are made up for the test."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta, timezone

import pytest
from tidecount.sinks.versioned import VersionedTable
from tidecount.streaming import ordered, sealed, sessions


def stream_of(spark, tmp_path, schema, *batches):
    """Each batch in a file of its own, read as one micro-batch."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/feed/{i:03d}")
        time.sleep(0.02)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed/*")


def test_folds_follow_the_original_order(spark, tmp_path, monkeypatch):
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["a", "b", ""]), rnd.randint(-5, 5), rnd.choice([0, 3599, 3600, -1])) for i in range(90)]
    rows += [rows[7], (90, None, 1, 0), (91, "a", None, 0), (92, "a", 1, None)]
    late = sorted(rows, key=lambda r: r[0] + rnd.random() * 20)
    schema = "seq long, word string, count int, seconds long"
    stream = stream_of(spark, tmp_path, schema, late[:30], late[30:70], late[70:], [(ordered.LAST_SEQ, None, None, None)])
    folds, waiting = ordered.folds_table(spark, f"{tmp_path}/folds"), ordered.waiting_table(spark, f"{tmp_path}/waiting")
    run = lambda: ordered.fold_windows(stream, folds, waiting, f"{tmp_path}/checkpoint", delay=20)
    replace = VersionedTable.replace

    def stops(self, load, rows):
        if load == 1:
            raise RuntimeError("stopped on purpose, after the folds were stored")
        return replace(self, load, rows)

    monkeypatch.setattr(VersionedTable, "replace", stops)
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    part = {(r.word, r.window_start): r.folded for r in ordered.read_folds(folds, ">").collect()}
    monkeypatch.setattr(VersionedTable, "replace", replace)
    run()
    want: dict = {}
    for _, word, count, seconds in sorted((r for r in rows if None not in r), key=lambda r: r[0]):
        key = word, datetime.fromtimestamp(seconds // 3600 * 3600, timezone.utc).replace(tzinfo=None)
        want[key] = want.get(key, ">") + f",{count}"
    assert {(r.word, r.window_start): r.folded for r in ordered.read_folds(folds, ">").collect()} == want
    assert part and all(want[key].startswith(text) for key, text in part.items())  # folded before the end
    assert waiting.read().count() == 0


@pytest.mark.parametrize("gap", [0, 3600])
def test_late_lines_join_sessions(spark, tmp_path, gap):
    first = datetime(2025, 6, 2, 22)
    at = [0, 3600, 3601, 7200, 7201, 10_801, 14_402, 90_000, 5]
    rows = [(i, (first + timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ"), "a A b" if i % 3 else "a") for i, s in enumerate(at)]
    rows += [(20, None, "a"), (21, rows[0][1], None), (22, "n/a", "a")]
    random.Random(gap).shuffle(rows)
    stream = stream_of(spark, tmp_path, "line_id long, sent_at string, value string", rows[:5], rows[5:9], rows[9:])
    table = sessions.sessions_table(spark, f"{tmp_path}/sessions")
    for _ in range(2):  # the second run finds nothing new
        sessions.track_sessions(stream, table, f"{tmp_path}/checkpoint", gap)
    want = []
    for word in "ab":
        times = sorted(datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ") for _, t, text in rows if t and t != "n/a" for x in (text or "").lower().split() if x == word)
        for i, t in enumerate(times):
            if not i or (t - times[i - 1]).total_seconds() > gap:
                want.append([word, t, t, 0])
            want[-1][2:] = t, want[-1][3] + 1
    assert sorted(map(list, sessions.read_sessions(table, gap).collect())) == sorted(want)


def test_a_sealed_hour_stays_as_it_is(spark, tmp_path, monkeypatch):
    at = lambda hour, minute=0: datetime(2025, 6, 2, hour, minute)
    one, two, three = [(1, at(8), "x\n"), (2, at(8, 59), None)], [(3, at(8, 59), ""), (4, at(9), " y"), (5, at(11), "z")], [(6, at(9), "clock ran back"), (7, at(11), "z")]
    stream = stream_of(spark, tmp_path, "line_id long, clock timestamp, value string", one, two, three)
    archive = sealed.SealedArchive(spark, f"{tmp_path}/archive")
    assert archive.read().collect() == []
    run = lambda: sealed.archive_by_ingestion(stream, archive, f"{tmp_path}/checkpoint", "clock")
    seal = sealed.SealedArchive.seal

    def stops(self, hours, number, still_open):
        seal(self, hours[:1], number, still_open)
        if number == 1:
            raise RuntimeError("stopped on purpose, between two seals")

    monkeypatch.setattr(sealed.SealedArchive, "seal", stops)
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    assert {r.line_id for r in archive.read().collect()} == {1, 2, 3}
    monkeypatch.setattr(sealed.SealedArchive, "seal", seal)
    run()
    assert {r.line_id for r in archive.read().collect()} == {1, 2, 3, 4}
    archive.end()
    got = {r.line_id: (r.bucket[-2:], r.ingested_at, r.value) for r in archive.read().collect()}
    assert got == {1: ("08", at(8), "x\n"), 2: ("08", at(8, 59), None), 3: ("08", at(8, 59), ""), 4: ("09", at(9), " y"), 5: ("11", at(11), "z"), 6: ("11", at(11), "clock ran back"), 7: ("11", at(11), "z")}
