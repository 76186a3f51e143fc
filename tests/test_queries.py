"""Every job with a fixed answer against its DuckDB statement at scale 0.01, plus laws of the others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.frames import same_rows
from tidecount.plans import archives, counts, eventtime, records, socket_lines, totals, udfs, windows, words

WITH_SQL = [
    (counts.document_word_count, counts.DOCUMENT_WORD_COUNT_SQL),
    (counts.word_count, counts.WORD_COUNT_SQL),
    (counts.deduplicated_word_count, counts.DEDUPLICATED_WORD_COUNT_SQL),
    (counts.tokenize_lines, counts.TOKENIZE_LINES_SQL),
    (counts.tokenize_keep_empty, counts.TOKENIZE_KEEP_EMPTY_SQL),
    (counts.running_word_count, counts.RUNNING_WORD_COUNT_SQL),
    (counts.per_source_running_word_count, counts.PER_SOURCE_RUNNING_WORD_COUNT_SQL),
    (counts.document_running_word_count, counts.DOCUMENT_RUNNING_WORD_COUNT_SQL),
    (counts.source_hourly_volume, counts.SOURCE_HOURLY_VOLUME_SQL),
    (eventtime.parse_sent_time, eventtime.PARSE_SENT_TIME_SQL),
    (eventtime.stamp_token_time, eventtime.STAMP_TOKEN_TIME_SQL),
    (eventtime.normalize_time_unit, eventtime.NORMALIZE_TIME_UNIT_SQL),
    (eventtime.event_bucket_path, eventtime.EVENT_BUCKET_PATH_SQL),
    (eventtime.batch_watermark, eventtime.BATCH_WATERMARK_SQL),
    (eventtime.late_row_flags, eventtime.LATE_ROW_FLAGS_SQL),
    (eventtime.late_rows_per_window, eventtime.LATE_ROWS_PER_WINDOW_SQL),
    (eventtime.source_lateness, eventtime.SOURCE_LATENESS_SQL),
    (eventtime.daily_count_by_word_and_time, eventtime.DAILY_COUNT_BY_WORD_AND_TIME_SQL),
    (eventtime.daily_word_count, eventtime.DAILY_WORD_COUNT_SQL),
    (eventtime.daily_record_totals_late_drop, eventtime.DAILY_RECORD_TOTALS_LATE_DROP_SQL),
    (records.merge_timed_counts, records.MERGE_TIMED_COUNTS_SQL),
    (records.running_count_by_word_and_time, records.RUNNING_COUNT_BY_WORD_AND_TIME_SQL),
    (records.validate_timed_records, records.VALIDATE_TIMED_RECORDS_SQL),
    (windows.clock_tumbling_count, windows.CLOCK_TUMBLING_COUNT_SQL),
    (windows.offset_tumbling_count, windows.OFFSET_TUMBLING_COUNT_SQL),
    (windows.sliding_window_count, windows.SLIDING_WINDOW_COUNT_SQL),
    (windows.window_all_count, windows.WINDOW_ALL_COUNT_SQL),
    (windows.window_report, windows.WINDOW_REPORT_SQL),
    (windows.window_min_max, windows.WINDOW_MIN_MAX_SQL),
    (windows.window_reduce, windows.WINDOW_REDUCE_SQL),
    (windows.window_fold, windows.WINDOW_FOLD_SQL),
    (windows.event_hourly_value_sum, windows.EVENT_HOURLY_VALUE_SUM_SQL),
    (socket_lines.socket_line_framing, socket_lines.SOCKET_LINE_FRAMING_SQL),
    (socket_lines.socket_running_word_count, socket_lines.SOCKET_RUNNING_WORD_COUNT_SQL),
    (archives.avro_export, archives.AVRO_EXPORT_SQL),
    (archives.avro_codec_export, archives.AVRO_CODEC_EXPORT_SQL),
    (archives.avro_round_trip, archives.AVRO_ROUND_TRIP_SQL),
    (archives.event_hour_avro_buckets, archives.EVENT_HOUR_AVRO_BUCKETS_SQL),
    (archives.bare_layout_avro_buckets, archives.BARE_LAYOUT_AVRO_BUCKETS_SQL),
    (archives.avro_time_range_scan, archives.AVRO_TIME_RANGE_SCAN_SQL),
    (archives.text_round_trip, archives.TEXT_ROUND_TRIP_SQL),
    (archives.running_count_text_export, archives.RUNNING_COUNT_TEXT_EXPORT_SQL),
    (archives.named_record_running_count, archives.NAMED_RECORD_RUNNING_COUNT_SQL),
    (archives.running_count_clock_buckets, archives.RUNNING_COUNT_CLOCK_BUCKETS_SQL),
    (archives.running_count_two_hourly_archives, archives.RUNNING_COUNT_TWO_HOURLY_ARCHIVES_SQL),
    (archives.per_second_count_clock_buckets, archives.PER_SECOND_COUNT_CLOCK_BUCKETS_SQL),
    (archives.fan_out_write, archives.FAN_OUT_WRITE_SQL),
    (archives.hourly_word_count_avro_archive, archives.HOURLY_WORD_COUNT_AVRO_ARCHIVE_SQL),
    (archives.timed_running_count_hourly_avro, archives.TIMED_RUNNING_COUNT_HOURLY_AVRO_SQL),
    (totals.incremental_hourly_totals, totals.INCREMENTAL_HOURLY_TOTALS_SQL),
    (totals.trending_words, totals.TRENDING_WORDS_SQL),
    (words.word_pair_lift, words.WORD_PAIR_LIFT_SQL),
    (words.reported_count_differences, words.REPORTED_COUNT_DIFFERENCES_SQL),
    (archives.watermarked_daily_count_archives, archives.WATERMARKED_DAILY_COUNT_ARCHIVES_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_sql(spark, sf01, duck, job, sql):
    kwargs = {"console": False} if "console" in job.__code__.co_varnames else {}
    ok, why = same_rows(job(spark, sf01, **kwargs).toPandas(), duck.execute(sql).df())
    assert ok, why


def test_histogram_keeps_the_empty_piece(spark, sf01, duck):
    got = counts.word_histogram(spark, sf01, console=False)
    ok, why = same_rows(got.toPandas(), duck.execute(counts.WORD_HISTOGRAM_SQL).df())
    assert ok, why
    assert got.filter(F.col("word") == "").count() == 1


def test_record_text_forms(spark, sf01, duck):
    got = records.record_text_forms(spark, sf01)
    ok, why = same_rows(got.drop("json").toPandas(), duck.execute(records.RECORD_TEXT_FORMS_SQL).df())
    assert ok, why
    nulls = got.filter(F.col("word").isNull() if "word" in got.columns else F.col("pair").startswith("(null,")).first()
    assert nulls.json.startswith('{"word":null,"count":')


def test_archives_read_back_every_valid_record(spark, sf01, duck):
    valid = duck.execute(
        "SELECT count(*) FROM timed_counts WHERE word IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL AND dt IS NOT NULL"
    ).fetchone()[0]
    buckets = archives.event_hour_avro_buckets(spark, sf01)
    assert buckets.count() == valid
    assert buckets.groupBy("bucket").agg(F.max("pos").alias("m"), F.count("*").alias("n")).filter("m + 1 != n").count() == 0
    layout = archives.bare_layout_avro_buckets(spark, sf01).collect()
    assert sum(r.records for r in layout) == valid
    assert all(__import__("re").fullmatch(r"\d{4}/\d{2}/\d{2}/\d{2}/file-part-\d+-\d+\.avro", r.path) for r in layout)


def test_text_and_csv_round_trips(spark, sf01, duck):
    lines = archives.text_round_trip(spark, sf01)
    expected = duck.execute(
        r"""SELECT count(*) FROM (SELECT unnest(string_split_regex(regexp_replace(value, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r'))
            FROM text_lines WHERE value IS NOT NULL)"""
    ).fetchone()[0]
    assert lines.count() == expected
    back = archives.csv_export(spark, sf01, sep=";", row_sep="\n").toPandas()
    ok, why = same_rows(back, duck.execute("SELECT line_id, source_id, received_at, value FROM text_lines").df())
    assert ok, why


def test_size_bounded_parts(spark, sf01):
    parts = archives.size_bounded_parts(spark, sf01, max_bytes=4096).collect()
    assert sum(r.lines for r in parts) == spark.read.parquet(f"{sf01}/text_lines.parquet").filter("value IS NOT NULL").count()
    assert max(r.bytes for r in parts) <= 4096 + 25000


def test_word_index(spark, sf01, duck, tmp_path):
    feed, path = spark.read.parquet(f"{sf01}/text_lines.parquet"), str(tmp_path / "index")
    words.write_word_index(feed, path)
    want = {(w, o): n for w, o, n in duck.execute(words.WORD_INDEX_SQL).fetchall()}
    assert {(r.word, r.origin): r.line_nos for r in spark.read.parquet(path).collect()} == want
    found = words.look_up(spark, path, "The")
    assert {(r.word, r.origin): r.line_nos for r in found.collect()} == {k: v for k, v in want.items() if k[0] == "the"}
    assert "EqualTo(word,the)" in found._jdf.queryExecution().executedPlan().toString()


def test_user_functions(spark, sf01, duck):
    tags = udfs.user_flat_map(spark, sf01)
    found = duck.execute("SELECT sum(len(regexp_extract_all(value, '[#@][A-Za-z0-9_]+'))) FROM text_lines").fetchone()[0]
    assert found > 0 and tags.count() == found and tags.filter("tag = ''").count() == 0
    traced = duck.execute("SELECT l.line_id, l.source_id, s.source_id AS traced_id, l.origin[length(s.uri) + 1:] AS place, true AS agrees FROM text_lines l JOIN line_sources s ON starts_with(l.origin, s.uri)").df()
    ok, why = same_rows(udfs.task_setup_map(spark, sf01).toPandas(), traced)
    assert ok, why
    window_rows = windows.window_apply(spark, sf01)
    assert window_rows.agg(F.sum("tokens")).first()[0] == eventtime.stamp_token_time(spark, sf01).count()
