"""Physical plans of the batch jobs: JVM-only operators, pruned scans, no full-input single-task step."""

from __future__ import annotations

import pytest

from tidecount.plans import counts, eventtime, records, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    counts.word_count,
    counts.running_word_count,
    counts.per_source_running_word_count,
    eventtime.daily_word_count,
    eventtime.late_row_flags,
    records.running_count_by_word_and_time,
    windows.sliding_window_count,
    windows.window_fold,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_jobs(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_running_counts_never_gather_a_key_in_one_partition(spark, sf01):
    plan = _plan(counts.running_word_count(spark, sf01))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(word" in plan and "_chunk" in plan


def test_watermark_global_window_runs_on_chunk_maxima_only(spark, sf01):
    plan = _plan(eventtime.batch_watermark(spark, sf01))
    for i, line in enumerate(plan.splitlines()):
        if "SinglePartition" in line:
            below = "\n".join(plan.splitlines()[i + 1 : i + 4])
            assert "HashAggregate" in below and "_wchunk" in below, plan


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _plan(counts.word_count(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "[line_id#" in scan and "value#" in scan and "sent_at" not in scan and "origin" not in scan
