"""The risk feature table: each facility's position and trailing behaviour, joined to its terms and borrower profile.

``accounts`` (valid facilities with their borrower columns) and ``positions`` (deduplicated transactions) come from a
``ValidatedBook``. Window functions run on the narrow positions table first, and the join then reuses their
partitioning. It is an inner join, so positions without an account and accounts without a position are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.credit import (
    DEFAULT_DPD,
    proxy_label,
    utilization_ratio,
    vintage_months,
)
from loanlens.operators.history import (
    snapshots,
    full_history_window,
    with_forward_default,
    with_trailing_features,
)
from loanlens.operators.validation import (
    POSITION_RULES,
    with_valid_parent_flag,
    passes_all,
)

# The columns of the feature table, in their stored order.
FEATURE_COLUMNS = (
    "borrower_id",
    "facility_id",
    "period_end_date",
    "risk_tier",
    "industry",
    "years_in_business",
    "annual_revenue",
    "facility_type",
    "credit_limit",
    "interest_rate",
    "collateral_value",
    "outstanding_exposure",
    "days_past_due",
    "dpd_bucket",
    "vintage_months",
    "utilization_ratio",
    "rolled_worse_3mo",
    "payment_ratio_trailing3_avg",
    "dpd_max_trailing6",
)


def with_account(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join all facility and borrower columns, and add the features derived from both tables."""
    derived_columns = {
        "vintage_months": vintage_months(),
        "utilization_ratio": utilization_ratio(),
    }
    return positions.join(accounts, "facility_id").withColumns(derived_columns)


def build_latest_features(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the feature table with one row per facility, as of its latest period."""
    return with_account(snapshots(positions), accounts).select(*FEATURE_COLUMNS)


def build_snapshots_with_quarantine_counts(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute each facility ID's snapshot and ``quarantined_rows`` in one pass over the deduplicated transactions.

    The snapshot and its ``utilization_ratio`` are only meaningful where ``has_features`` is true.
    """
    is_valid = passes_all(POSITION_RULES)
    period_counts = {
        "periods": F.count("*").over(full_history_window()),
        "sound_periods": F.count_if(is_valid).over(full_history_window()),
    }
    latest = snapshots(
        transactions.withColumns(period_counts).where(
            is_valid | (F.col("sound_periods") == 0)
        )
    )
    valid_periods = F.when(F.col("has_valid_parent"), F.col("sound_periods")).otherwise(
        0
    )
    return latest.join(
        with_valid_parent_flag(accounts), "facility_id", "left"
    ).withColumns(
        {
            "has_features": valid_periods > 0,
            "quarantined_rows": F.col("periods") - valid_periods,
            "utilization_ratio": utilization_ratio(),
        }
    )


def build_historical_features(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build point-in-time features for every period. No row uses data from a later period."""
    return with_account(with_trailing_features(positions), accounts).select(
        *FEATURE_COLUMNS
    )


def with_proxy_label(features: DataFrame) -> DataFrame:
    """Add the high-risk ``label`` that the scoring models are trained on."""
    return features.withColumn("label", proxy_label())


def get_pre_default_periods(positions: DataFrame) -> DataFrame:
    """Return the non-defaulted periods eligible for a forecast, with ``horizon_end`` and ``default_next3``."""
    return with_forward_default(positions).where(F.col("days_past_due") < DEFAULT_DPD)


def build_forecast_dataset(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build historical features for the periods not in default, labelled by whether a default followed."""
    examples = with_account(
        get_pre_default_periods(with_trailing_features(positions)), accounts
    )
    return examples.select(*FEATURE_COLUMNS, "horizon_end", "default_next3")
