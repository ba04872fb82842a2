"""Row-level credit metrics: delinquency bucket, ratios, loan age and the high-risk flag."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.numeric import as_column

# Days past due: inclusive upper bounds of the delinquent buckets, and the high-risk and default thresholds.
BUCKET_EDGES = (30, 60, 90)
HIGH_RISK_DPD = 60
DEFAULT_DPD = 90


def bucket_names(edges: Sequence[int] = BUCKET_EDGES) -> list[str]:
    """Return the delinquency bucket labels from best to worst: by default Current, 1-30, 31-60, 61-90 and 90+."""
    delinquent_labels = [
        f"{lower + 1}-{upper}" for lower, upper in zip((0, *edges), edges)
    ]
    return ["Current", *delinquent_labels, f"{edges[-1]}+"]


def dpd_bucket(
    days_past_due: Column | str = "days_past_due", edges: Sequence[int] = BUCKET_EDGES
) -> Column:
    """Bucket days past due. Only zero is Current; negatives map to the first delinquent bucket, null to the worst."""
    dpd = as_column(days_past_due)
    current_label, *delinquent_labels, worst_label = bucket_names(edges)
    bucket_cases = [
        F.when(dpd <= edge, label) for edge, label in zip(edges, delinquent_labels)
    ]
    return F.coalesce(
        F.when(dpd == 0, current_label), *bucket_cases, F.lit(worst_label)
    )


def payment_ratio(
    actual: Column | str = "actual_payment",
    scheduled: Column | str = "scheduled_payment",
) -> Column:
    """Return the uncapped ratio of actual to scheduled payment. A period with nothing due counts as paid in full."""
    return _safe_divide(actual, scheduled).otherwise(1.0)


def utilization_ratio(
    exposure: Column | str = "outstanding_exposure",
    limit: Column | str = "credit_limit",
) -> Column:
    """Return the uncapped ratio of exposure to credit limit, or null if the limit is not positive."""
    return _safe_divide(exposure, limit)


def vintage_months(
    as_of: Column | str = "period_end_date",
    disbursed: Column | str = "disbursement_date",
) -> Column:
    """Return months on book, truncated toward zero. Consecutive month ends count as one full month apart."""
    return F.months_between(as_of, disbursed).cast("int")


def proxy_label(
    days_past_due: Column | str = "days_past_due",
    rolled_worse: Column | str = "rolled_worse_3mo",
    threshold: int = HIGH_RISK_DPD,
) -> Column:
    """Return 1 for a seriously delinquent or worsening facility, else 0. This is current status, not a forecast."""
    return flag(
        (as_column(days_past_due) >= threshold) | (as_column(rolled_worse) == 1)
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))
