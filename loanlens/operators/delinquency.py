"""Delinquency over time: monthly trends, vintage curves and roll rates.

``positions`` and ``accounts`` come from a ``ValidatedBook``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.credit import DEFAULT_DPD, dpd_bucket
from loanlens.functions.dates import month_index, quarter_start
from loanlens.operators.features import with_account
from loanlens.operators.history import month_ends, facility_window


def monthly_trend(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each tier's delinquent share of exposure at every month end, with the previous calendar month's share."""
    is_delinquent = F.col("days_past_due") > 0
    exposure = F.col("outstanding_exposure")
    previous_month_window = (
        Window.partitionBy("risk_tier")
        .orderBy(month_index("month_end"))
        .rangeBetween(-1, -1)
    )
    return (
        month_ends(positions)
        .join(accounts, "facility_id")
        .groupBy("month_end", "risk_tier")
        .agg(
            F.count("*").alias("facility_count"),
            F.count_if(is_delinquent).alias("delinquent_count"),
            F.sum(exposure).alias("total_exposure"),
            F.try_divide(
                F.sum(F.when(is_delinquent, exposure).otherwise(0.0)), F.sum(exposure)
            ).alias("delinquent_share"),
        )
        .withColumn(
            "previous_share", F.first("delinquent_share").over(previous_month_window)
        )
    )


def cohort_curves(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute cumulative default rates by disbursement quarter and months on book. Cured defaults still count.

    Each facility is reduced to at most three events: entry at month 0, first default and last observation. The curves
    are running sums of these events, which avoids expanding to one row per facility and month.
    """
    months_on_book = F.col("vintage_months")
    lifecycles = (
        with_account(positions, accounts)
        .where(months_on_book >= 0)
        .groupBy(
            "facility_id", quarter_start("disbursement_date").alias("cohort_start")
        )
        .agg(
            F.lit(0).alias("entered"),
            F.min(F.when(F.col("days_past_due") >= DEFAULT_DPD, months_on_book)).alias(
                "defaulted"
            ),
            F.max(months_on_book).alias("last_seen"),
        )
    )
    event_types = ["entered", "defaulted", "last_seen"]
    event_counts = (
        lifecycles.unpivot("cohort_start", event_types, "event", "month")
        .where("month IS NOT NULL")
        .groupBy("cohort_start", "month")
        .agg(
            *[
                F.count_if(F.col("event") == event_type).alias(event_type)
                for event_type in event_types
            ]
        )
    )
    cohort_window = Window.partitionBy("cohort_start").orderBy("month")
    cumulative_counts = event_counts.withColumns(
        {
            "cohort_size": F.sum("entered").over(cohort_window),
            "cum_defaults": F.sum("defaulted").over(cohort_window),
            "gone_after": F.sum("last_seen").over(cohort_window),
            "holds_until": F.coalesce(F.lead("month").over(cohort_window) - 1, "month"),
        }
    ).withColumn("months_on_book", F.explode(F.sequence("month", "holds_until")))
    exits_in_month = F.when(
        F.col("months_on_book") == F.col("month"), F.col("last_seen")
    ).otherwise(0)
    return cumulative_counts.select(
        "cohort_start",
        "months_on_book",
        "cohort_size",
        (F.col("cohort_size") - F.col("gone_after") + exits_in_month).alias(
            "observed_count"
        ),
        "cum_defaults",
        (F.col("cum_defaults") / F.col("cohort_size")).alias("cum_default_rate"),
    )


def count_bucket_transitions(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count each tier's DPD bucket transitions between consecutive periods, regardless of the gap between them.

    A facility's last period has a null ``to_bucket``, so this small table also gives the current bucket distribution.
    """
    return (
        positions.withColumn("from_bucket", dpd_bucket())
        .withColumn("to_bucket", F.lead("from_bucket").over(facility_window()))
        .join(accounts, "facility_id")
        .groupBy("risk_tier", "from_bucket", "to_bucket")
        .agg(
            F.count("*").alias("moves"),
            F.sum("outstanding_exposure").alias("moved_exposure"),
        )
    )


def roll_rates(transitions: DataFrame) -> DataFrame:
    """Add ``roll_rate`` to the observed ``count_bucket_transitions``: their share per tier and source bucket."""
    from_bucket_total = F.sum("moves").over(
        Window.partitionBy("risk_tier", "from_bucket")
    )
    return transitions.where("to_bucket IS NOT NULL").withColumn(
        "roll_rate", F.col("moves") / from_bucket_total
    )
