"""Portfolio reports by risk tier and delinquency bucket. Tiers are matched exactly, and null is a separate tier."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.credit import bucket_names
from loanlens.operators.frames import union_all

# The columns of a scored portfolio, in their stored order.
SCORE_COLUMNS = (
    "borrower_id",
    "facility_id",
    "period_end_date",
    "risk_tier",
    "dpd_bucket",
    "utilization_ratio",
    "label",
    "risk_score",
)

SUMMARY_GROUP_COLUMNS = ["risk_tier", "dpd_bucket"]
SUMMARY_ROWS_SHOWN = 20
WATCHLIST_LENGTH = 100


def summary(scored: DataFrame) -> DataFrame:
    """Return the facility count, mean score and mean utilization for each non-empty tier and bucket."""
    return scored.groupBy(SUMMARY_GROUP_COLUMNS).agg(*_count_and_mean_exprs())


def as_single_sorted_file(summary_df: DataFrame) -> DataFrame:
    """Sort a summary lexicographically by tier and bucket in a single partition. It has at most five rows per tier."""
    return summary_df.repartition(1).sortWithinPartitions(SUMMARY_GROUP_COLUMNS)


def summary_head(
    summary_df: DataFrame, num_rows: int = SUMMARY_ROWS_SHOWN
) -> DataFrame:
    """Return the first ``num_rows`` rows of a summary, sorted lexicographically by tier and bucket."""
    return summary_df.orderBy(SUMMARY_GROUP_COLUMNS).limit(num_rows)


def summarize_by_tier(scored: DataFrame) -> DataFrame:
    """Return the facility count, mean score, mean utilization and high-risk count per tier."""
    return scored.groupBy("risk_tier").agg(
        *_count_and_mean_exprs(), F.sum("label").alias("high_risk_count")
    )


def build_bucket_matrix(features: DataFrame) -> DataFrame:
    """Pivot facility counts to one row per tier and one column per bucket, from ``dpd_current`` to ``dpd_90_plus``."""
    return features.groupBy("risk_tier").agg(*_bucket_count_exprs())


def compute_run_metrics(
    facilities: DataFrame, parent_counts: Iterable[DataFrame]
) -> DataFrame:
    """Compute a single row of run metrics from the facilities and the parent table counts.

    ``facilities`` is the output of ``build_snapshots_with_quarantine_counts`` with ``label`` and ``split`` added.
    """
    is_test = F.col("has_features") & (F.col("split") == "test")
    return union_all(
        [facilities, *(counts.select("quarantined_rows") for counts in parent_counts)]
    ).agg(
        F.count_if("has_features").alias("facility_count"),
        F.sum("quarantined_rows").alias("quarantined_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(is_test, F.col("label"))).alias("test_high_risk_rate"),
        F.avg(F.when(is_test, F.col("utilization_ratio"))).alias(
            "test_avg_utilization"
        ),
    )


def build_run_overview(
    features: DataFrame, scored: DataFrame, quarantines: Iterable[DataFrame]
) -> DataFrame:
    """Summarize a run for the whole book (``scope`` all), with its quarantine count, and per tier (``scope`` tier)."""
    unioned = union_all(
        [
            features.selectExpr("risk_tier", "true AS is_facility"),
            scored.selectExpr(
                *SUMMARY_GROUP_COLUMNS,
                "true AS is_scored",
                "label",
                "risk_score",
                "utilization_ratio",
            ),
        ]
    )
    scoped = unioned.withColumn(
        "scope", F.explode(F.array(F.lit("all"), F.lit("tier")))
    )
    quarantine_counts = [
        table.selectExpr("'all' AS scope", "count(*) AS quarantined_rows")
        for table in quarantines
    ]
    return (
        union_all([scoped, *quarantine_counts])
        .groupBy(
            "scope",
            F.when(F.col("scope") == "tier", F.col("risk_tier")).alias("risk_tier"),
        )
        .agg(
            F.count("is_facility").alias("facility_count"),
            F.count("is_scored").alias("scored_count"),
            F.count_if(F.col("label") == 1).alias("high_risk_count"),
            F.avg("label").alias("high_risk_rate"),
            F.avg("risk_score").alias("avg_risk_score"),
            F.avg("utilization_ratio").alias("avg_utilization"),
            *_bucket_count_exprs(),
            F.sum("quarantined_rows").alias("quarantined_rows"),
        )
    )


def get_top_risks(scored: DataFrame, top_n: int = WATCHLIST_LENGTH) -> DataFrame:
    """Return the ``top_n`` facilities per tier by score-weighted exposure.

    Spark rewrites the rank filter as a limit per task and tier, so only the top-ranked rows are shuffled.
    """
    rank_window = Window.partitionBy("risk_tier").orderBy(
        F.desc("exposure_at_risk"), "facility_id"
    )
    return (
        scored.withColumn(
            "exposure_at_risk", F.col("risk_score") * F.col("outstanding_exposure")
        )
        .select(
            "risk_tier",
            F.row_number().over(rank_window).alias("watch_rank"),
            "facility_id",
            "borrower_id",
            "dpd_bucket",
            "risk_score",
            "outstanding_exposure",
            "exposure_at_risk",
        )
        .where(F.col("watch_rank") <= top_n)
    )


def _count_and_mean_exprs() -> list[Column]:
    means = {"avg_risk_score": "risk_score", "avg_utilization": "utilization_ratio"}
    return [
        F.count("*").alias("facility_count"),
        *[F.avg(column).alias(name) for name, column in means.items()],
    ]


def _bucket_count_exprs() -> list[Column]:
    return [
        F.count_if(F.col("dpd_bucket") == bucket).alias(_bucket_column_name(bucket))
        for bucket in bucket_names()
    ]


def _bucket_column_name(bucket: str) -> str:
    return "dpd_" + bucket.lower().replace("-", "_").replace("+", "_plus")
