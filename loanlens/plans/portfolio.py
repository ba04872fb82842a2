"""Portfolio reports on composition, exposure, and historical and projected delinquency."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import delinquency, exposure, losses, markov, reports
from loanlens.operators.features import (
    build_snapshots_with_quarantine_counts,
    with_account,
)
from loanlens.operators.history import get_recent_periods
from loanlens.plans.common import label_and_split, load_book, load_features


def tier_bucket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities by risk tier and delinquency bucket."""
    return reports.build_bucket_matrix(load_features(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of run KPIs: facility count, quarantined row counts, and the held-out set's size and metrics."""
    book = load_book(spark, data_dir)
    facilities_df = label_and_split(
        build_snapshots_with_quarantine_counts(
            book.transaction_survivors, book.accounts
        )
    )
    return reports.compute_run_metrics(
        facilities_df, [book.borrowers.counts, book.facilities.counts]
    )


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's total exposure, collateral shortfall and worst delinquency."""
    return exposure.by_borrower(load_features(spark, data_dir))


def industry_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's share of the portfolio and its borrower concentration."""
    return exposure.concentration(_load_latest_balances(spark, data_dir))


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure, delinquency and yield by tier, industry and facility type, with all subtotals and totals."""
    return exposure.cube(_load_latest_balances(spark, data_dir))


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current exposure by calendar quarter of maturity and facility type."""
    return exposure.by_maturity(_load_latest_balances(spark, data_dir))


def runoff_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project balance runoff, interest and cash flow per tier over five years, assuming every instalment is paid."""
    return exposure.runoff(_load_latest_balances(spark, data_dir))


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate utilization percentiles per tier and year over the full history."""
    book = load_book(spark, data_dir)
    return exposure.utilization_percentiles(with_account(book.positions, book.accounts))


def delinquency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's delinquent share of exposure at each month end."""
    book = load_book(spark, data_dir)
    return delinquency.monthly_trend(book.positions, book.accounts)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each disbursement quarter's cumulative default rate by months on book."""
    book = load_book(spark, data_dir)
    return delinquency.cohort_curves(book.positions, book.accounts)


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period transition rates between delinquency buckets for each tier."""
    return delinquency.roll_rates(_load_bucket_transitions(spark, data_dir))


def bucket_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each tier's delinquency bucket distribution up to twelve periods ahead, assuming constant roll rates."""
    return markov.project_bucket_counts(_load_bucket_transitions(spark, data_dir))


def default_before_cure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of rolling to 90+ before curing to Current, per tier and delinquent bucket."""
    return markov.compute_absorption_probabilities(
        _load_bucket_transitions(spark, data_dir)
    )


def default_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recoveries against exposure at default, per tier and year of default."""
    book = load_book(spark, data_dir)
    return losses.recoveries(book.positions, book.accounts)


def cross_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-defaulted facilities whose borrower has defaulted on another facility."""
    return losses.cross_defaults(_load_latest_balances(spark, data_dir))


def _load_latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each facility's latest position to its account, for reports that need no trailing features."""
    book = load_book(spark, data_dir)
    return with_account(get_recent_periods(book.positions, 1), book.accounts)


def _load_bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    book = load_book(spark, data_dir)
    return delinquency.count_bucket_transitions(book.positions, book.accounts)
