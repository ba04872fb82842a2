"""Streaming and merge results are the same regardless of arrival order or point of failure."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanlens import cli
from loanlens.modeling.training import load_model, with_score
from loanlens.operators import joins
from loanlens.operators.features import with_proxy_label
from loanlens.operators.reports import SCORE_COLUMNS
from loanlens.plans import refresh, streams
from loanlens.plans.common import load_book
from loanlens.schemas import FEED, TRANSACTIONS
from loanlens.sources.deliveries import read_delivery_stream
from loanlens.sources.keyed_table import KeyedTable
from loanlens.sources.landing import read_feed_stream
from loanlens.streaming.delinquency import DelinquencyAlertsJob, MonthlyTotalsJob
from loanlens.streaming.facilities import LiveSnapshotsJob
from loanlens.streaming.intake import FeedValidationJob, FileIngestJob, IntakeMonitorJob
from loanlens.streaming.job import BatchLog
from loanlens.workspace import stage, staging
from tests.books import (
    EdgeCaseBook,
    make_arrow_table,
    make_df,
    period_date,
    position,
    make_feed_record,
    write_csv_file,
    write_data_dir,
)
from tests.compare import assert_same_rows, get_expected_result


def write_landing_records(landing_dir: Path, records: list[tuple]) -> str:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(FEED.schema, records),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return str(landing_dir)


def run_batches(spark, job, landing_dir: Path, *batches: list[tuple]):
    for records in batches:
        job.catch_up(
            read_feed_stream(spark, write_landing_records(landing_dir, records))
        )
    return job.result()


@pytest.fixture
def fail_after_next_write(monkeypatch):
    """Return a function that injects a failure after the next table write, possibly leaving a batch partly written."""

    def inject_failure() -> None:
        failures = [OSError("stopped by the test")]

        def with_failure(write):
            def write_then_fail(*args):
                result = write(*args)
                if failures:
                    raise failures.pop()
                return result

            return write_then_fail

        monkeypatch.setattr(KeyedTable, "upsert", with_failure(KeyedTable.upsert))
        monkeypatch.setattr(BatchLog, "append", with_failure(BatchLog.append))

    return inject_failure


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    tables = EdgeCaseBook(seed=11, size=60).tables()
    data_dir = write_data_dir(tmp_path_factory.mktemp("book"), tables)
    validated = load_book(spark, data_dir)
    return (
        data_dir,
        tables[FEED.name],
        stage(validated.accounts),
        stage(validated.positions),
    )


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (FeedValidationJob, "routed_records"),
        (IntakeMonitorJob, "daily_intake"),
        (MonthlyTotalsJob, "monthly_delinquency"),
        (DelinquencyAlertsJob, "delinquency_alerts"),
        (LiveSnapshotsJob, "merged_snapshots"),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, tmp_path, book, fail_after_next_write, job_class, sql
):
    data_dir, records, accounts, positions = book
    records = random.Random(5).sample(records, len(records))
    midpoint = len(records) // 2

    def create_job():
        extra_args = (
            [accounts] if job_class in (FeedValidationJob, LiveSnapshotsJob) else []
        )
        job = job_class(spark, str(tmp_path / "job"), *extra_args)
        if job_class is LiveSnapshotsJob:
            job.start_from(positions)
        return job

    run_batches(spark, create_job(), tmp_path / "landing", records[:midpoint])
    fail_after_next_write()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_batches(spark, create_job(), tmp_path / "landing", records[midpoint:])
    redelivered = records[::3]
    result = run_batches(spark, create_job(), tmp_path / "landing", redelivered)

    redelivery_data_dir = write_data_dir(
        tmp_path / "all", {FEED.name: records + redelivered}
    )
    is_feed_only = job_class in (
        IntakeMonitorJob,
        MonthlyTotalsJob,
        DelinquencyAlertsJob,
    )
    assert_same_rows(
        result,
        get_expected_result(sql, redelivery_data_dir if is_feed_only else data_dir),
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_COLLECTED_KEYS": 250},
        {"MAX_COLLECTED_KEYS": 250, "MAX_BROADCAST_KEYS": 280},
    ],
    ids=["collected", "broadcast", "shuffled"],
)
def test_batch_with_many_facilities_updates_state_once(
    large_cluster, tmp_path, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(joins, name, limit)
    ids = [f"F{i}" for i in range(300)]
    records = [
        make_feed_record(i, 1, position(facility_id=facility_id))
        for i, facility_id in enumerate([None, "", "f1", *ids, *["F1"] * 80])
    ]
    accounts = make_df(
        large_cluster, "facility_id string", [(facility_id,) for facility_id in ids]
    )
    job = FeedValidationJob(large_cluster, str(tmp_path / "job"), accounts)
    query = job.start(
        read_feed_stream(
            large_cluster, write_landing_records(tmp_path / "landing", records * 2)
        ),
        availableNow=True,
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == len(records)

    # A batch containing only redelivered records is empty after deduplication.
    routed_df = run_batches(
        large_cluster, job, tmp_path / "landing", records[:9]
    ).orderBy("record_id")
    assert [row.reasons for row in routed_df.collect()] == ["invalid_facility"] * 3 + [
        None
    ] * 380


def test_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), spark.range(0).schema, merge_after=2)
    assert log.read().collect() == []
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)

    # Simulate a compaction that was interrupted before writing its _SUCCESS marker.
    incomplete_dir = tmp_path / "log_merged" / "batches=4-5"
    spark.range(4, 5).write.parquet(str(incomplete_dir))
    (incomplete_dir / "_SUCCESS").unlink()
    assert sorted(row.id for row in log.read().collect()) == list(range(6))

    log.append(spark.range(6, 7), 6)
    for superseded_dir in log.superseded_folders():
        shutil.rmtree(superseded_dir.removeprefix("file:"))
    assert {path.name for path in tmp_path.glob("*/*")} == {
        "batches=0-3",
        "batches=4-5",
        "batch_id=6",
    }
    assert sorted(row.id for row in log.read().collect()) == list(range(7))


def test_compaction_skips_large_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loanlens.streaming.job.MERGED_FOLDER_BYTES", 10)
    log = BatchLog(spark, str(tmp_path / "log"), spark.range(0).schema, merge_after=2)
    for batch_id in range(3):
        log.append(spark.range(1), batch_id)
    assert log.superseded_folders() == [] and log.read().count() == 3


def test_late_record_retracts_subsequent_alert(spark, tmp_path):
    job = DelinquencyAlertsJob(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    on_time_records = [
        make_feed_record(1, 1, position(1, dpd=30)),
        make_feed_record(3, 3, position(3, dpd=90)),
        make_feed_record(4, 4, position(0, dpd=0)),
    ]
    assert run_batches(spark, job, landing_dir, on_time_records).select(
        "record_id", "previous_dpd"
    ).collect() == [(3, 30)]
    late_records = [make_feed_record(2, 2, position(2, dpd=60))]
    assert run_batches(spark, job, landing_dir, late_records).select(
        "record_id", "previous_dpd"
    ).collect() == [(2, 30)]


def test_latest_position_carries_forward_across_days(spark, tmp_path):
    first_batch = [
        make_feed_record(1, 1, position(2, dpd=70)),
        make_feed_record(2, 2, position(3, dpd=10)),
        make_feed_record(3, 30, position(1, dpd=99)),
    ]
    second_batch = [make_feed_record(4, 96, position(4, dpd=60))]
    alerts = run_batches(
        spark,
        DelinquencyAlertsJob(spark, str(tmp_path / "job")),
        tmp_path / "landing",
        first_batch,
        second_batch,
    )
    assert sorted(alerts.select("record_id", "previous_dpd").collect()) == [
        (1, None),
        (4, 10),
    ]


def test_correction_removes_facility_from_previous_bucket(spark, tmp_path):
    original = [make_feed_record(1, 1, position(0, dpd=45, exposure=1e20))]
    correction = [make_feed_record(2, 2, position(0, exposure=0.1))]
    totals = run_batches(
        spark,
        MonthlyTotalsJob(spark, str(tmp_path / "job")),
        tmp_path / "landing",
        original,
        correction,
    )
    assert totals.collect() == [(period_date(1), "Current", 1, 0.1)]


def test_cli_processes_backlog_in_batches(spark, tmp_path, book):
    data_dir, records, accounts, _ = book
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    for batch in (records[::2], records[1::2]):
        write_landing_records(landing_dir, batch)
    cli.main(
        [
            "follow",
            "snapshots",
            str(landing_dir),
            str(job_dir),
            "--book",
            data_dir,
            "--batch-bytes",
            "1",
            "--once",
        ]
    )
    assert len(list(job_dir.glob("snapshots/changes/commit=*"))) == 2
    assert_same_rows(
        LiveSnapshotsJob(spark, str(job_dir), accounts).result(),
        get_expected_result("merged_snapshots", data_dir),
    )


def test_each_landing_file_is_ingested_exactly_once(
    spark, tmp_path, fail_after_next_write
):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    write_csv_file(
        landing_dir / "1 May",
        TRANSACTIONS,
        [position(0), position(0), position(1, exposure=-1.0)],
    )
    cli.main(["follow", "files", str(landing_dir), job_dir, "--once"])

    write_csv_file(landing_dir / "2 May", TRANSACTIONS, [position(2, dpd=None)])
    fail_after_next_write()
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        FileIngestJob(spark, job_dir).catch_up(
            read_delivery_stream(spark, str(landing_dir), TRANSACTIONS)
        )
    cli.main(["follow", "files", str(landing_dir), job_dir, "--once"])
    delivery_stats = sorted(FileIngestJob(spark, job_dir).result().collect())
    assert delivery_stats == [
        ("1 May", 2, 1, 1000.0, period_date(0)),
        ("2 May", 0, 1, None, None),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (refresh.upsert_transactions, "history_changes"),
        (refresh.refresh_feature_table, "refreshed_features"),
    ],
)
def test_merge_retry_is_idempotent(
    spark, tmp_path, book, fail_after_next_write, query, sql
):
    data_dir = book[0]
    fail_after_next_write()
    with pytest.raises(OSError, match="stopped by the test"):
        query(spark, data_dir, str(tmp_path))
    assert_same_rows(
        query(spark, data_dir, str(tmp_path)), get_expected_result(sql, data_dir)
    )
    files = set(tmp_path.rglob("*"))
    assert_same_rows(
        query(spark, data_dir, str(tmp_path)), get_expected_result(sql, data_dir)
    )
    assert set(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (refresh.upsert_transactions, "history_changes"),
        (refresh.refresh_feature_table, "refreshed_features"),
    ],
)
def test_incremental_run_applies_new_and_late_records(
    spark, tmp_path, book, query, sql
):
    tables = EdgeCaseBook(seed=11, size=60).tables()
    query(
        spark,
        write_data_dir(tmp_path / "earlier", tables | {FEED.name: book[1][::2]}),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        query(spark, book[0], str(tmp_path / "out")), get_expected_result(sql, book[0])
    )


def test_running_stream_does_not_depend_on_staging_dir(spark, tmp_path, book):
    data_dir, records, accounts, _ = book
    with staging(spark) as materialize:
        job = FeedValidationJob(spark, str(tmp_path / "job"), materialize(accounts))
        query = job.start(
            read_feed_stream(spark, write_landing_records(tmp_path / "landing", []))
        )
    Path(write_landing_records(tmp_path / "incoming", records), "0.parquet").rename(
        tmp_path / "landing" / "1.parquet"
    )
    query.processAllAvailable()
    query.stop()
    assert_same_rows(job.result(), get_expected_result("routed_records", data_dir))


def test_streaming_scores_match_batch_scores_from_saved_model(spark, tmp_path, book):
    data_dir = book[0]
    streaming_scores = streams.stream_score_updates(spark, data_dir, str(tmp_path))
    refreshed_features = spark.createDataFrame(
        get_expected_result("refreshed_features", data_dir)
    ).where("refreshed")
    batch_scores = with_score(
        load_model(str(tmp_path / "model")), with_proxy_label(refreshed_features)
    )
    assert_same_rows(streaming_scores, batch_scores.select(*SCORE_COLUMNS))
