"""Portfolio reports based on credit bureau scores, and performance metrics for those scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import bureau, drift, losses, metrics, reports, tail_risk
from loanlens.operators.features import with_proxy_label
from loanlens.plans.common import (
    OutputWriter,
    load_book,
    load_bureau_scored,
    load_features,
)
from loanlens.schemas import BUREAU_SCORES
from loanlens.sources.book import read_table

BASELINE_YEAR = 2023


def scored_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each facility's snapshot with the latest bureau score as of the snapshot date, partitioned by risk tier."""
    return OutputWriter(spark, output_dir).scores(load_bureau_scored(spark, data_dir))


def stored_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary by tier and bucket to a single sorted CSV file, and print its first rows."""
    return OutputWriter(spark, output_dir).summary(load_bureau_scored(spark, data_dir))


def portfolio_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and print the summary by tier and bucket, and return it with each row's position in the file."""
    sorted_df = reports.as_single_sorted_file(
        stored_summary(spark, data_dir, output_dir)
    )
    return sorted_df.withColumn(
        "sort_position", (F.monotonically_increasing_id() + 1).cast("int")
    )


def summary_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the summary without writing output."""
    return reports.summary_head(reports.summary(load_bureau_scored(spark, data_dir)))


def tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facility count, mean score, mean utilization and high-risk count per tier."""
    return reports.summarize_by_tier(load_bureau_scored(spark, data_dir))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 facilities in each tier by score-weighted exposure."""
    return reports.get_top_risks(load_bureau_scored(spark, data_dir))


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected credit loss per tier and stage from each facility's score, exposure and collateral."""
    return losses.expected_loss(_load_labelled_scores(spark, data_dir))


def credit_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one-year credit VaR at 95%, 99% and 99.9% confidence under correlated borrower defaults."""
    return tail_risk.estimate_tail_losses(
        losses.with_default_risk(_load_labelled_scores(spark, data_dir))
    )


def cumulative_class_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and KS curve: cumulative shares of high-risk and other facilities at each distinct score."""
    return metrics.class_curve(load_bureau_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve, overall and per tier."""
    metrics_df = metrics.separation_by_tier(load_bureau_scored(spark, data_dir))
    return metrics_df.select("scope", "risk_tier", "positives", "negatives", "auc")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS statistic between high-risk and other facilities, and its cutoff score, overall and per tier."""
    metrics_df = metrics.separation_by_tier(load_bureau_scored(spark, data_dir))
    return metrics_df.selectExpr(
        "scope",
        "risk_tier",
        "positives + negatives AS facility_count",
        "ks",
        "cutoff_score",
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overall AUC and KS from at most 1,000 score bins, for routine monitoring."""
    return metrics.binned_separation(load_bureau_scored(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table: high-risk rate, capture rate and lift per score decile."""
    return metrics.gains_table(load_bureau_scored(spark, data_dir))


def score_stability(
    spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Measure quarterly drift in the score distribution with the population stability index (PSI)."""
    return drift.compute_score_psi(
        bureau.usable_scores(read_table(spark, data_dir, BUREAU_SCORES)), baseline_year
    )


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facility migration between score bands across consecutive bureau reports."""
    return bureau.score_band_migration(read_table(spark, data_dir, BUREAU_SCORES))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each period's point-in-time score against defaults in the next three periods, by score band."""
    return bureau.backtest(
        load_book(spark, data_dir).transactions.valid,
        read_table(spark, data_dir, BUREAU_SCORES),
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = with_proxy_label(load_features(spark, data_dir))
    return bureau.with_latest_known_score(
        labelled_df, read_table(spark, data_dir, BUREAU_SCORES)
    )
