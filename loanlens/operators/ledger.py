"""Payment calculations: instalment schedules, and arrears and balances derived from payments alone."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import round_to_cents, is_finite, share_in_cents
from loanlens.operators.history import facility_window, cumulative_window

BALANCE_TYPE = "decimal(24,2)"
ADJUSTMENT_SHARE = Decimal("0.01")


@dataclass(frozen=True)
class RepaymentTerms:
    """Repayment terms: instalments are a share of the credit limit, due at fixed intervals from disbursement."""

    periods: int = 24
    period_days: int = 30
    instalment_share: Decimal = Decimal("0.03")


STANDARD_TERMS = RepaymentTerms()


def build_schedule(
    facilities: DataFrame, cutoff: date, terms: RepaymentTerms = STANDARD_TERMS
) -> DataFrame:
    """Return one row per facility and instalment due on or before ``cutoff``."""
    return (
        _with_terms(facilities, cutoff, terms)
        .where("scheduled_periods > 0")
        .withColumn(
            "period_no", F.explode(F.sequence(F.lit(0), F.col("scheduled_periods") - 1))
        )
        .select(
            "facility_id",
            "period_no",
            _due_date(F.col("period_no"), terms).alias("due_date"),
            "instalment",
        )
    )


def reconcile_schedule(
    positions: DataFrame,
    facilities: DataFrame,
    cutoff: date,
    terms: RepaymentTerms = STANDARD_TERMS,
) -> DataFrame:
    """Count each facility's scheduled, matched, missing, unscheduled and underpaid periods.

    The period number is derived from the days since disbursement, so the schedule is never exploded into rows.
    """
    days = F.datediff("period_end_date", "disbursement_date")
    period_no = F.floor(days / terms.period_days).cast("int")
    on_schedule = (
        (days >= 0)
        & (days == period_no * terms.period_days)
        & (period_no < F.col("scheduled_periods"))
    )

    paid = F.coalesce("actual_payment", F.lit(0.0))
    # A finite payment that overflows the decimal type counts as underpaid only if it is negative.
    is_underpaid = (
        F.isnotnull("instalment")
        & is_finite(paid)
        & F.coalesce(round_to_cents(paid) < F.col("instalment"), paid < 0)
    )

    per_facility = (
        _with_terms(facilities, cutoff, terms)
        .join(
            positions.where(F.col("period_end_date") <= cutoff), "facility_id", "left"
        )
        .groupBy("facility_id", "disbursement_date", "scheduled_periods")
        .agg(
            F.count("period_end_date").alias("reported_periods"),
            F.collect_list(F.when(on_schedule, period_no)).alias("matched"),
            F.count_if(on_schedule & is_underpaid).alias("underpaid_periods"),
        )
    )
    scheduled = F.col("scheduled_periods")
    matched = F.size("matched").cast("long")
    first_missing = F.array_min(
        F.array_except(F.sequence(F.lit(0), scheduled), "matched")
    )
    return per_facility.select(
        "facility_id",
        scheduled.cast("long").alias("scheduled_periods"),
        matched.alias("matched_periods"),
        (scheduled - matched).alias("missing_periods"),
        (F.col("reported_periods") - matched).alias("unscheduled_periods"),
        "underpaid_periods",
        F.when(matched < scheduled, _due_date(first_missing, terms)).alias(
            "first_missing_date"
        ),
    )


def derive_dpd(
    positions: DataFrame, terms: RepaymentTerms = STANDARD_TERMS
) -> DataFrame:
    """Derive days past due from payments: a missed period adds its days and any other subtracts them, floored at 0."""
    missed = (F.col("scheduled_payment") > 0) & (
        F.coalesce("actual_payment", F.lit(0.0)) == 0
    )
    delta = F.when(F.col("missed"), terms.period_days).otherwise(-terms.period_days)
    return with_floored_balance(
        positions.withColumn("missed", missed.eqNullSafe(True)), delta, "derived_dpd"
    ).select(
        "facility_id",
        "period_end_date",
        "missed",
        F.col("derived_dpd").cast("int"),
        "days_past_due",
        (F.col("days_past_due") - F.col("derived_dpd")).alias("dpd_difference"),
    )


def roll_forward(
    positions: DataFrame,
    facilities: DataFrame,
    adjustment_share: Decimal = ADJUSTMENT_SHARE,
) -> DataFrame:
    """Roll each facility's first reported balance forward in exact cents, and compute the drift from later reports.

    Each later period subtracts the payment and adds ``adjustment_share`` of the limit. Invalid amounts count as 0.
    """
    zero = F.lit(Decimal("0.00"))
    adjustments = facilities.select(
        "facility_id",
        F.coalesce(share_in_cents("credit_limit", adjustment_share), zero).alias(
            "adjustment"
        ),
    )
    amounts = positions.join(adjustments, "facility_id").select(
        "facility_id",
        "period_end_date",
        F.coalesce(round_to_cents("outstanding_exposure"), zero).alias(
            "reported_exposure"
        ),
        (
            F.col("adjustment") - F.coalesce(round_to_cents("actual_payment"), zero)
        ).alias("movement"),
    )
    delta = F.when(
        F.row_number().over(facility_window()) == 1, F.col("reported_exposure")
    ).otherwise(F.col("movement"))
    return with_floored_balance(amounts, delta, "rolled_balance").select(
        "facility_id",
        "period_end_date",
        F.col("reported_exposure").cast(BALANCE_TYPE),
        F.col("rolled_balance").cast(BALANCE_TYPE),
        (F.col("reported_exposure") - F.col("rolled_balance"))
        .cast(BALANCE_TYPE)
        .alias("drift"),
    )


def with_floored_balance(
    positions: DataFrame, delta: Column, output_col: str
) -> DataFrame:
    """Add each facility's running balance ``b[t] = max(0, b[t-1] + delta[t])``, starting from zero.

    The recurrence needs no row-by-row loop. By Lindley's identity (1952) the balance is the running sum of the deltas
    minus the running minimum of that sum, where that minimum is negative.
    """
    running_min = F.least(F.min("unfloored").over(cumulative_window()), F.lit(0))
    return (
        positions.withColumn("step", delta)
        .withColumn("unfloored", F.sum("step").over(cumulative_window()))
        .select(
            *positions.columns, (F.col("unfloored") - running_min).alias(output_col)
        )
    )


def _with_terms(
    facilities: DataFrame, cutoff: date, terms: RepaymentTerms
) -> DataFrame:
    due_by_cutoff = (
        F.floor(F.datediff(F.lit(cutoff), "disbursement_date") / terms.period_days) + 1
    )
    return facilities.select(
        "facility_id",
        "disbursement_date",
        F.least(F.greatest(due_by_cutoff, F.lit(0)), F.lit(terms.periods))
        .cast("int")
        .alias("scheduled_periods"),
        share_in_cents("credit_limit", terms.instalment_share).alias("instalment"),
    )


def _due_date(period_no: Column, terms: RepaymentTerms) -> Column:
    return F.date_add("disbursement_date", period_no * terms.period_days)
