"""Window functions over each facility's position history.

The input is deduplicated, so a facility has at most one row per day. The date range thus bounds every window partition,
even for a facility with a third of the raw rows. All windows share the same partitioning and sort order, so chaining
these functions costs a single shuffle. Lookbacks count rows, not months, so they span more time if there are gaps.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanlens.functions.credit import DEFAULT_DPD, dpd_bucket, flag, payment_ratio
from loanlens.functions.dates import month_index

MAX_DAYS_BETWEEN_PERIODS = 31
DEFAULT_HORIZON = 3


@dataclass(frozen=True)
class Lookback:
    """Window length of each trailing feature, in periods. The lengths appear in the feature column names."""

    roll: int = 3
    payments: int = 3
    peak: int = 6

    @property
    def periods(self) -> int:
        """Number of most recent rows needed to compute a facility's snapshot."""
        return max(self.roll + 1, self.payments, self.peak)


STANDARD_LOOKBACK = Lookback()


def facility_window() -> WindowSpec:
    """Return a window partitioned by facility and ordered by period, oldest first."""
    return Window.partitionBy("facility_id").orderBy("period_end_date")


def trailing_window(periods: int) -> WindowSpec:
    """Return a window of up to ``periods`` rows ending at the current row."""
    return facility_window().rowsBetween(1 - periods, Window.currentRow)


def cumulative_window() -> WindowSpec:
    """Return a window over a facility's rows up to and including the current row."""
    return facility_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return a window over all of a facility's rows."""
    return facility_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lead_period_date(periods: int = 1) -> Column:
    """Return the facility's period end date ``periods`` rows ahead, or null if there is no such row."""
    return F.lead("period_end_date", periods).over(facility_window())


def with_trailing_features(
    positions: DataFrame, lookback: Lookback = STANDARD_LOOKBACK
) -> DataFrame:
    """Add the delinquency bucket, payment ratio and trailing features to every period.

    A facility has rolled worse if its days past due exceed those ``lookback.roll`` periods ago, even within one bucket.
    """
    dpd = F.col("days_past_due")
    lagged_dpd_col = f"dpd_{lookback.roll}mo_ago"
    avg_ratio_col = f"payment_ratio_trailing{lookback.payments}_avg"
    max_dpd_col = f"dpd_max_trailing{lookback.peak}"
    windowed = positions.withColumn("payment_ratio", payment_ratio()).withColumns(
        {
            lagged_dpd_col: F.lag(dpd, lookback.roll).over(facility_window()),
            avg_ratio_col: F.avg("payment_ratio").over(
                trailing_window(lookback.payments)
            ),
            max_dpd_col: F.max(dpd).over(trailing_window(lookback.peak)),
        }
    )
    rolled_worse = flag(dpd > F.col(lagged_dpd_col)).alias(
        f"rolled_worse_{lookback.roll}mo"
    )
    bucket = dpd_bucket().alias("dpd_bucket")
    return windowed.select(
        *positions.columns,
        bucket,
        lagged_dpd_col,
        rolled_worse,
        "payment_ratio",
        avg_ratio_col,
        max_dpd_col,
    )


def get_recent_periods(positions: DataFrame, periods: int) -> DataFrame:
    """Return each facility's latest ``periods`` rows. Using ``lead`` avoids the extra descending sort of a ranking."""
    return (
        positions.withColumn("beyond", lead_period_date(periods))
        .where("beyond IS NULL")
        .drop("beyond")
    )


def fold_old_periods(judged_transactions: DataFrame, periods: int) -> DataFrame:
    """Keep invalid rows and each facility's latest valid rows, preserving the sums of ``copies`` and ``keys``.

    Counts from dropped rows are added to the oldest retained valid row, so ``periods`` must be at least 1.
    """
    is_valid = F.col("is_valid")
    age = F.col("valid_in_all") - F.col("valid_keys")
    counts = {
        "valid_copies": F.sum(F.when(is_valid, F.col("copies"))).over(
            cumulative_window()
        ),
        "valid_keys": F.count_if(is_valid).over(cumulative_window()),
        "valid_in_all": F.count_if(is_valid).over(full_history_window()),
    }
    is_oldest_retained = is_valid & (age == periods - 1)
    rolled_up = {
        name: F.when(is_oldest_retained, F.col(f"valid_{name}")).otherwise(F.col(name))
        for name in ("copies", "keys")
    }
    return (
        judged_transactions.withColumns(counts)
        .where(~is_valid | (age < periods))
        .withColumns(rolled_up)
        .drop(*counts)
    )


def snapshots(
    positions: DataFrame, lookback: Lookback = STANDARD_LOOKBACK
) -> DataFrame:
    """Return each facility's latest row, regardless of age, with its trailing features."""
    return get_recent_periods(
        with_trailing_features(
            get_recent_periods(positions, lookback.periods), lookback
        ),
        1,
    )


def month_ends(positions: DataFrame) -> DataFrame:
    """Return each facility's month-end positions from its first month to its last, forward-filling gaps."""
    months_in_force = F.coalesce(
        month_index(lead_period_date()) - month_index("period_end_date"), F.lit(1)
    )
    return (
        positions.withColumn("months_in_force", months_in_force)
        .where("months_in_force > 0")
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("months_in_force") - 1))
        )
        .select(
            "facility_id",
            F.last_day(F.add_months("period_end_date", "age")).alias("month_end"),
            "period_end_date",
            "outstanding_exposure",
            "days_past_due",
            dpd_bucket().alias("dpd_bucket"),
            (F.col("age") > 0).alias("carried_forward"),
        )
    )


def with_forward_default(
    positions: DataFrame, horizon: int = DEFAULT_HORIZON, threshold: int = DEFAULT_DPD
) -> DataFrame:
    """Add ``horizon_end`` and the label ``default_next<horizon>``, flagging a default in the next ``horizon`` periods.

    Rows with an incomplete horizon are dropped, since keeping only their known defaults would bias the rate.
    """
    max_future_dpd = F.max("days_past_due").over(
        facility_window().rowsBetween(1, horizon)
    )
    labels = {
        "horizon_end": lead_period_date(horizon),
        f"default_next{horizon}": flag(max_future_dpd >= threshold),
    }
    return positions.withColumns(labels).where("horizon_end IS NOT NULL")


def spells(positions: DataFrame) -> DataFrame:
    """Return one row per run of consecutive delinquent periods, with its peak days past due and cure date, if any."""
    is_delinquent = F.col("days_past_due") > 0
    starts_spell = is_delinquent & (
        F.lag("days_past_due", 1, 0).over(facility_window()) <= 0
    )
    return (
        positions.withColumns(
            {"starts_spell": starts_spell, "next_date": lead_period_date()}
        )
        .where(is_delinquent)
        .withColumn(
            "spell_no", F.count_if("starts_spell").over(cumulative_window()).cast("int")
        )
        .groupBy("facility_id", "spell_no")
        .agg(
            F.min("period_end_date").alias("start_date"),
            F.max("period_end_date").alias("end_date"),
            F.count("*").alias("periods"),
            F.max("days_past_due").alias("peak_dpd"),
            F.max_by("next_date", "period_end_date").alias("cure_date"),
        )
    )


def find_period_gaps(
    judged_transactions: DataFrame, max_days: int = MAX_DAYS_BETWEEN_PERIODS
) -> DataFrame:
    """Find consecutive valid periods more than ``max_days`` apart, and count the quarantined periods between them.

    All deduplicated rows with a date are numbered before filtering, so skipped row numbers give the quarantined count.
    """
    return (
        judged_transactions.where("period_end_date IS NOT NULL")
        .withColumn("period_no", F.row_number().over(facility_window()).cast("long"))
        .where("is_valid")
        .withColumns(
            {
                "gap_start": F.lag("period_end_date").over(facility_window()),
                "quarantined_periods": F.col("period_no")
                - F.lag("period_no").over(facility_window())
                - 1,
            }
        )
        .select(
            "facility_id",
            "gap_start",
            F.col("period_end_date").alias("gap_end"),
            F.datediff("period_end_date", "gap_start").alias("gap_days"),
            "quarantined_periods",
        )
        .where(F.col("gap_days") > max_days)
    )
