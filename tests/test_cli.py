"""The command-line runner finds every job that takes (spark, folder) and runs one."""

from __future__ import annotations

from tidecount.__main__ import jobs, main


def test_jobs_are_listed():
    table = jobs()
    for name in ("word_count", "running_word_count", "daily_word_count", "event_hour_avro_buckets", "socket_line_framing"):
        assert name in table
    assert "write_event_hour_archive" not in table


def test_runs_a_job_to_a_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    main(["word_count", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
