"""Batch jobs that incrementally update stored tables from the transaction feed.

The first run against an output directory performs the initial load. Later runs write only unprocessed feed records,
including late arrivals. The jobs are idempotent, so they are safe to rerun after an interruption or with more records.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import audit_trail, feed
from loanlens.operators.features import build_latest_features
from loanlens.operators.joins import BatchKeys
from loanlens.plans.common import OutputWriter, load_book
from loanlens.schemas import FEED
from loanlens.sources.book import read_table
from loanlens.sources.keyed_table import KeyedTable
from loanlens.streaming.history_store import RecentHistoryStore, FullHistoryStore
from loanlens.workspace import staging, run_concurrently

AUDIT_TRAIL = "audit_trail"


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected periods into the stored history, and quarantine rejected records.

    Return every stored row with its ``change_type`` relative to the initial history.
    """
    book = load_book(spark, data_dir)
    writer = OutputWriter(spark, output_dir)
    feed_df = read_table(spark, data_dir, FEED)
    history = FullHistoryStore(spark, writer.path("history"))
    quarantine = KeyedTable(spark, writer.path("feed_quarantine"), FEED.key)
    with staging(spark) as stage:
        facility_ids_df = stage(book.accounts.select("facility_id"))

        def quarantine_invalid_records() -> None:
            invalid_df = (
                feed.validate_records(feed_df, facility_ids_df)
                .where("NOT is_valid")
                .drop("is_valid")
                .distinct()
            )
            if not quarantine.exists():
                quarantine.replace(invalid_df)
            elif not (
                new_df := stage(
                    invalid_df.join(
                        quarantine.read_versions(), list(FEED.key), "left_anti"
                    )
                )
            ).isEmpty():
                quarantine.upsert(new_df)

        def merge_valid_records() -> None:
            history.start_from(book.positions, facility_ids_df)
            if not (
                new_df := stage(
                    history.unseen(
                        feed.get_latest_valid_records(feed_df, facility_ids_df)
                    )
                )
            ).isEmpty():
                history.merge(new_df)

        run_concurrently(spark, quarantine_invalid_records, merge_valid_records)
    return history.changes()


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute stored features only for facilities affected by the feed, and mark them as ``refreshed``."""
    book = load_book(spark, data_dir)
    writer = OutputWriter(spark, output_dir)
    history = RecentHistoryStore(spark, writer.path("recent_history"))
    feature_table = KeyedTable(spark, writer.path("live_features"), ["facility_id"])
    with staging(spark) as stage:
        accounts_df = stage(book.accounts)
        history.start_from(book.positions, accounts_df)
        if not feature_table.exists():
            feature_table.replace(
                build_latest_features(history.read(), accounts_df).withColumn(
                    "refreshed", F.lit(False)
                )
            )

        new_df = stage(
            history.unseen(
                feed.get_latest_valid_records(
                    read_table(spark, data_dir, FEED), accounts_df
                )
            )
        )
        if (affected_keys := BatchKeys(new_df, "facility_id")).count:
            # Merge the history last: a rerun skips the feature refresh for any record already in it.
            refreshed_df = build_latest_features(
                history.read(affected_keys, new_df), affected_keys.narrow(accounts_df)
            )
            feature_table.upsert(refreshed_df.withColumn("refreshed", F.lit(True)))
            history.merge(new_df)
    return feature_table.read()


def transaction_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each period with its validity interval (SCD Type 2), so past reports can be reproduced."""
    book = load_book(spark, data_dir)
    with staging(spark) as stage:
        book.store_accounts(["facility_id"], stage)
        valid_df = feed.validate_records(
            read_table(spark, data_dir, FEED), book.accounts
        ).where("is_valid")
        versions_df = audit_trail.versions(
            book.transactions.valid,
            stage(valid_df.select(FEED.columns).distinct()),
            stage,
        )
        return OutputWriter(spark, output_dir).table(AUDIT_TRAIL, versions_df)


def history_as_known_at(
    spark: SparkSession, output_dir: str, moment: datetime
) -> DataFrame:
    """Return the history as of ``moment``, from the table that ``transaction_audit_trail`` wrote to ``output_dir``."""
    return audit_trail.get_transactions_as_of(
        spark.read.parquet(OutputWriter(spark, output_dir).path(AUDIT_TRAIL)), moment
    )
