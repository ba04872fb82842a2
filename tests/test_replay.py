"""Tests that an interrupted archive replay resumes from its directory and that late-arriving files are ingested."""

import os
import time
from datetime import timedelta

import pytest

from loanlens.modeling import training
from loanlens.operators.features import with_proxy_label
from loanlens.operators.reports import SCORE_COLUMNS
from loanlens.plans import streams
from loanlens.schemas import TRANSACTIONS
from loanlens.sources.deliveries import read_delivery_stream
from loanlens.sources.landing import read_feed_stream
from loanlens.streaming.intake import FileIngestJob, IntakeMonitorJob
from loanlens.streaming.job import StreamingJob
from loanlens.workspace import map_concurrently
from tests.books import position, make_feed_record, write_csv_file
from tests.compare import assert_same_rows, get_expected_result
from tests.test_definitions import QUERIES, SQL_FILES
from tests.test_streaming import write_landing_records

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
A_YEAR_AGO = (time.time() - timedelta(days=365).total_seconds(),) * 2


def test_streaming_queries_resume_after_interruption_without_retraining(
    spark, small_dir, tmp_path, monkeypatch
):
    original_catch_up = StreamingJob.catch_up

    def catch_up_and_interrupt(job, stream):
        original_catch_up(job, stream)
        raise InterruptedError

    def run_until_interrupted(name: str) -> None:
        with pytest.raises(InterruptedError):
            QUERIES[name](spark, small_dir, str(tmp_path / name))
        # Simulate the partial write left by an interruption while landing the second batch of files.
        (first_batch_dir,) = tmp_path.glob(f"{name}/landing/wave-*")
        partial_batch_dir = first_batch_dir.with_name(
            first_batch_dir.name.replace("wave-1", "wave-2")
        )
        partial_batch_dir.mkdir()
        (partial_batch_dir / "part-0.parquet").write_bytes(b"cut off")

    def rerun_twice(name: str) -> list:
        return [
            QUERIES[name](spark, small_dir, str(tmp_path / name)).toArrow()
            for _ in range(2)
        ]

    monkeypatch.setattr(StreamingJob, "catch_up", catch_up_and_interrupt)
    map_concurrently(spark, run_until_interrupted, STREAMING_QUERIES)
    monkeypatch.setattr(StreamingJob, "catch_up", original_catch_up)
    monkeypatch.delattr(training, "fit_models")

    refreshed_df = with_proxy_label(
        spark.createDataFrame(
            get_expected_result("refreshed_features", small_dir)
        ).where("refreshed")
    )
    scored_df = training.with_score(
        training.load_model(f"{tmp_path}/stream_score_updates/model"), refreshed_df
    )
    for name, results in zip(
        STREAMING_QUERIES, map_concurrently(spark, rerun_twice, STREAMING_QUERIES)
    ):
        expected = (
            get_expected_result(SQL_FILES[name], small_dir)
            if name in SQL_FILES
            else scored_df.select(*SCORE_COLUMNS)
        )
        for result in results:
            assert_same_rows(result, expected)


def test_replay_directory_rejects_different_archive(
    spark, small_dir, empty_dir, tmp_path
):
    streams.stream_csv_ingest(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another archive"):
        streams.stream_csv_ingest(spark, small_dir, str(tmp_path))


def test_feed_file_with_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    job = IntakeMonitorJob(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    job.catch_up(
        read_feed_stream(
            spark,
            write_landing_records(landing_dir, [make_feed_record(1, 1, position())]),
        )
    )
    os.utime(
        f"{write_landing_records(landing_dir, [make_feed_record(2, 1, position())])}/1.parquet",
        A_YEAR_AGO,
    )
    for _ in range(2):
        job.catch_up(read_feed_stream(spark, str(landing_dir)))
    assert job.result().select("deliveries", "records").collect() == [(2, 2)]


def test_csv_delivery_with_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    job = FileIngestJob(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    write_csv_file(landing_dir / "fresh", TRANSACTIONS, [position()])
    job.catch_up(read_delivery_stream(spark, str(landing_dir), TRANSACTIONS))
    write_csv_file(landing_dir / "late", TRANSACTIONS, [position()])
    os.utime(landing_dir / "late" / TRANSACTIONS.file_name, A_YEAR_AGO)
    for _ in range(2):
        job.catch_up(read_delivery_stream(spark, str(landing_dir), TRANSACTIONS))
    assert sorted(row[:2] for row in job.result().collect()) == [
        ("fresh", 1),
        ("late", 1),
    ]
