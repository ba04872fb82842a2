"""Views of individual features with their input columns, for tracing a value in the feature table to its source.

Spark prunes the window expressions and columns that a view does not select.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import features
from loanlens.schemas import TRANSACTIONS


def period_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delinquency bucket for each valid period."""
    return _select_period_features(spark, data_dir, "days_past_due", "dpd_bucket")


def payment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of actual to scheduled payment for each valid period."""
    return _select_period_features(
        spark, data_dir, "scheduled_payment", "actual_payment", "payment_ratio"
    )


def earlier_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days past due and its three-period lag."""
    return _select_period_features(spark, data_dir, "days_past_due", "dpd_3mo_ago")


def worsening_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag periods where days past due is higher than three periods earlier."""
    return _select_period_features(
        spark, data_dir, "days_past_due", "dpd_3mo_ago", "rolled_worse_3mo"
    )


def trailing_payment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean payment ratio over the current and two preceding periods."""
    return _select_period_features(
        spark, data_dir, "payment_ratio", "payment_ratio_trailing3_avg"
    )


def trailing_peak_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling maximum days past due over the current and five preceding periods."""
    return _select_period_features(
        spark, data_dir, "days_past_due", "dpd_max_trailing6"
    )


def facility_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's whole months on book as of its snapshot."""
    return features.enriched_snapshot(spark, data_dir).select(
        *TRANSACTIONS.key, "disbursement_date", "vintage_months"
    )


def facility_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's credit utilization ratio as of its snapshot."""
    output_columns = ["outstanding_exposure", "credit_limit", "utilization_ratio"]
    return features.enriched_snapshot(spark, data_dir).select(
        *TRANSACTIONS.key, *output_columns
    )


def _select_period_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return features.rolling_features(spark, data_dir).select(
        *TRANSACTIONS.key, *columns
    )
