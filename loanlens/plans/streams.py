"""Queries that build each streaming job's tables by replaying the archived feed or file deliveries.

The archive is replayed in batches, and the job is stopped after each one. ``output_dir`` is the job's directory; a query
rerun with the same directory resumes where it stopped. To consume a live feed instead, create the job from
``loanlens.streaming`` and call its ``start`` method.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling import training
from loanlens.modeling.splits import training_rows
from loanlens.operators.features import build_latest_features
from loanlens.plans.common import OutputWriter, label_and_split, load_book
from loanlens.schemas import CSV_LINES, FEED, TRANSACTIONS
from loanlens.sources.book import read_table
from loanlens.streaming.delinquency import DelinquencyAlertsJob, MonthlyTotalsJob
from loanlens.streaming.facilities import LiveScoresJob, LiveSnapshotsJob
from loanlens.streaming.intake import FeedValidationJob, FileIngestJob, IntakeMonitorJob
from loanlens.streaming.replay import replay_deliveries, replay_feed
from loanlens.workspace import staging


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest transaction files exactly once as they arrive, and report accepted and rejected rows per delivery."""
    job = FileIngestJob(spark, OutputWriter(spark, output_dir).folder)
    return replay_deliveries(read_table(spark, data_dir, CSV_LINES), TRANSACTIONS, job)


def stream_validate_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each feed record exactly once to the accepted or quarantine table, and return the rows of both."""
    job = FeedValidationJob(
        spark,
        OutputWriter(spark, output_dir).folder,
        load_book(spark, data_dir).accounts,
    )
    return replay_feed(read_table(spark, data_dir, FEED), job)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the feed's volume, redeliveries, incomplete records and reporting lag per day."""
    return replay_feed(
        read_table(spark, data_dir, FEED),
        IntakeMonitorJob(spark, OutputWriter(spark, output_dir).folder),
    )


def stream_monthly_delinquency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain totals per reporting month and delinquency bucket, with corrections superseding earlier records."""
    return replay_feed(
        read_table(spark, data_dir, FEED),
        MonthlyTotalsJob(spark, OutputWriter(spark, output_dir).folder),
    )


def stream_delinquency_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert each time the feed shows a facility transitioning to 60 or more days past due."""
    return replay_feed(
        read_table(spark, data_dir, FEED),
        DelinquencyAlertsJob(spark, OutputWriter(spark, output_dir).folder),
    )


def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each facility's snapshot and trailing features as new, late and corrected periods arrive."""
    book = load_book(spark, data_dir)
    job = LiveSnapshotsJob(spark, OutputWriter(spark, output_dir).folder, book.accounts)
    job.start_from(book.positions)
    return replay_feed(read_table(spark, data_dir, FEED), job)


def stream_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the random forest on the stored loan book, then rescore facilities as the feed changes their history."""
    book = load_book(spark, data_dir)
    writer = OutputWriter(spark, output_dir)
    job = LiveScoresJob(spark, writer.folder, book.accounts, writer.path("model"))
    job.start_from(book.positions)

    if not training.is_saved(spark, job.model_path):
        with staging(spark) as stage:
            train_df = stage(
                training_rows(
                    label_and_split(
                        build_latest_features(job.history.read(), job.accounts.read())
                    )
                )
            )
            training.save_model(
                training.fit_model(train_df, training.forest()), job.model_path
            )
    return replay_feed(read_table(spark, data_dir, FEED), job)
