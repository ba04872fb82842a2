"""Queries that derive risk features and labels from the validated transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import history
from loanlens.operators.features import (
    build_historical_features,
    with_account,
    with_proxy_label,
)
from loanlens.plans.common import OutputWriter, load_book, load_features
from loanlens.schemas import TRANSACTIONS


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid period with its delinquency bucket, payment ratio and trailing window features."""
    return load_book(spark, data_dir).per_facility(history.with_trailing_features)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest valid period with its trailing window features."""
    return load_book(spark, data_dir).per_facility(history.snapshots)


def enriched_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each facility's snapshot with all facility and borrower columns."""
    book = load_book(spark, data_dir)
    return with_account(history.snapshots(book.positions), book.accounts)


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the 19-column feature table, with one row per facility as of its latest period."""
    return OutputWriter(spark, output_dir).features(load_features(spark, data_dir))


def feature_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time features for every historical period, partitioned by month, for backtests and audits."""
    book = load_book(spark, data_dir)
    month = F.trunc("period_end_date", "month")
    features_df = build_historical_features(book.positions, book.accounts).withColumn(
        "period_month", month
    )
    # Every task has rows for every month. Rebalance to avoid a small file per task and month, and to split skewed months.
    rebalanced_df = features_df.hint("rebalance", "period_month")
    return (
        OutputWriter(spark, output_dir)
        .table("feature_history", rebalanced_df, "period_month")
        .drop("period_month")
    )


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's position at every calendar month end in its lifetime, forward-filling gaps."""
    return load_book(spark, data_dir).per_facility(history.month_ends)


def proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's high-risk flag with the two columns it is derived from."""
    snapshots = latest_snapshot(spark, data_dir)
    return with_proxy_label(
        snapshots.select(*TRANSACTIONS.key, "days_past_due", "rolled_worse_3mo")
    )


def forward_default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each period that has three subsequent periods by whether any of them reaches 90 days past due."""
    labelled_df = load_book(spark, data_dir).per_facility(history.with_forward_default)
    return labelled_df.select(
        *TRANSACTIONS.key, "days_past_due", "horizon_end", "default_next3"
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the valid history, which lengthen lookback windows, and count the quarantined periods in each."""
    return history.find_period_gaps(load_book(spark, data_dir).transactions.rows)


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's spells of consecutive delinquent periods, with their severity and cure date."""
    return load_book(spark, data_dir).per_facility(history.spells)
