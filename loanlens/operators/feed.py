"""Validation, deduplication and aggregation of the transaction feed (``schemas.FEED``).

Each function is defined on a set of records, regardless of arrival order or redeliveries, so the batch merge and
the streaming jobs share them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.credit import HIGH_RISK_DPD, dpd_bucket
from loanlens.functions.dates import utc_date
from loanlens.operators.dedup import drop_redeliveries, get_latest_records
from loanlens.operators.frames import union_all
from loanlens.operators.joins import left_join_salted
from loanlens.operators.running import greatest_before
from loanlens.operators.validation import (
    POSITION_RULES,
    STANDALONE_TRANSACTION_RULES,
    TRANSACTION_RULES,
    with_valid_parent_flag,
    validate_rows,
    passes_all,
)
from loanlens.schemas import FEED, TRANSACTIONS

# Orders records for the same period; a later version corrects an earlier one.
VERSION_COLUMNS = ["received_at", "record_id"]
# Orders records for the same facility; the latest gives its current position.
RECENCY_COLUMNS = ["period_end_date", *VERSION_COLUMNS]

MONTH_KEY = ["facility_id", "month_end"]
DAY_KEY = ["facility_id", "intake_date"]

REQUIRED_COLUMNS = (
    "facility_id",
    "period_end_date",
    "outstanding_exposure",
    "days_past_due",
)
LATE_AFTER_DAYS = 30

REPORT_COLUMNS = [
    "record_id",
    "facility_id",
    "received_at",
    "period_end_date",
    "days_past_due",
]


def validate_records(records: DataFrame, valid_facilities: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reasons`` to every record. The join is salted because one facility may dominate."""
    parents = with_valid_parent_flag(valid_facilities.select("facility_id"))
    joined = left_join_salted(records, parents, "facility_id", spread_by=FEED.key)
    return validate_rows(joined, TRANSACTION_RULES).select(
        *FEED.columns, "is_valid", "reasons"
    )


def get_latest_valid_records(
    records: DataFrame, valid_facilities: DataFrame
) -> DataFrame:
    """Return the latest valid record per facility and period. An invalid record never supersedes a valid one."""
    latest = get_latest_records(
        records.where(passes_all(POSITION_RULES)), TRANSACTIONS.key, VERSION_COLUMNS
    )
    return latest.join(valid_facilities, "facility_id", "left_semi").select(
        *TRANSACTIONS.columns, *VERSION_COLUMNS
    )


def filter_newer_records(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter ``get_latest_valid_records`` output to periods with no equal or later version in ``stored``."""
    new = updates.alias("new")
    old = stored.alias("old")
    same_period = [
        F.col(f"new.{column}") == F.col(f"old.{column}") for column in TRANSACTIONS.key
    ]
    new_version, old_version = (
        F.struct(*[f"{side}.{column}" for column in VERSION_COLUMNS])
        for side in ("new", "old")
    )
    return new.join(old, [*same_period, old_version >= new_version], "left_anti")


def with_null_version(transactions: DataFrame) -> DataFrame:
    """Add null version columns to non-feed transactions, so any feed record supersedes them.

    The result has the same schema as the output of ``get_latest_valid_records``.
    """
    return transactions.withColumns(
        {column: F.lit(None).cast(FEED.types[column]) for column in VERSION_COLUMNS}
    )


def upsert_records(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``get_latest_valid_records`` output into a history. ``change_type`` is inserted, updated or unchanged."""
    key = list(TRANSACTIONS.key)
    values = F.struct(*TRANSACTIONS.value_columns)
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    return (
        target.select(*key, values.alias("before"))
        .join(updates.select(*key, values.alias("after")), key, "full")
        .withColumn("merged", F.coalesce(after, before))
        .select(*key, "merged.*", change_type.alias("change_type"))
    )


def daily_intake(records: DataFrame) -> DataFrame:
    """Count deliveries and distinct, incomplete and late records per UTC intake date, with the maximum delay.

    Streaming does not support distinct counts, so raw and deduplicated records are unioned into one aggregation.
    """
    intake_date = utc_date("received_at").alias("intake_date")
    deliveries = records.select(intake_date, F.lit(True).alias("delivery"))
    record_metrics = records.select(
        "record_id",
        intake_date,
        F.expr(" OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)).alias(
            "incomplete"
        ),
        F.datediff(intake_date, "period_end_date").alias("delay"),
    )
    return (
        union_all([deliveries, drop_redeliveries(record_metrics, "record_id")])
        .groupBy("intake_date")
        .agg(
            F.count("delivery").alias("deliveries"),
            F.count("incomplete").alias("records"),
            F.count_if("incomplete").alias("incomplete_records"),
            F.count_if(F.col("delay") > LATE_AFTER_DAYS).alias("late_records"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def get_monthly_positions(records: DataFrame) -> DataFrame:
    """Return one record per facility and calendar month: the latest version of its latest period."""
    valid = records.where(passes_all(STANDALONE_TRANSACTION_RULES))
    by_month = valid.withColumn("month_end", F.last_day("period_end_date"))
    return get_latest_records(
        by_month.select(
            *MONTH_KEY, *RECENCY_COLUMNS, "outstanding_exposure", "days_past_due"
        ),
        MONTH_KEY,
        RECENCY_COLUMNS,
    )


def aggregate_monthly_totals(positions: DataFrame) -> DataFrame:
    """Aggregate ``get_monthly_positions`` output to facility count and exposure per month and delinquency bucket."""
    return positions.groupBy("month_end", dpd_bucket().alias("dpd_bucket")).agg(
        F.count("*").alias("facility_count"),
        F.sum("outstanding_exposure").alias("total_exposure"),
    )


def get_dpd_reports(records: DataFrame) -> DataFrame:
    """Return deduplicated days-past-due (DPD) reports, dropping any with null fields."""
    return records.select(REPORT_COLUMNS).dropna().distinct()


def daily_reports(reports: DataFrame) -> DataFrame:
    """Return the latest DPD report per facility and intake date, the only one that can stay in effect on later days."""
    return get_latest_records(
        reports.withColumn("intake_date", utc_date("received_at")),
        DAY_KEY,
        RECENCY_COLUMNS,
    )


def evaluate_alerts(reports: DataFrame, threshold: int = HIGH_RISK_DPD) -> DataFrame:
    """Return the DPD reports at or above ``threshold`` days, with ``previous_dpd`` and ``is_alert`` added.

    A report is an alert if it takes the facility across the threshold. Reports are evaluated in intake order, and one
    covering an older period than an earlier report is stale. The report in effect is therefore a running maximum by
    ``RECENCY_COLUMNS``. The number of reports per facility is unbounded, so the maximum uses range-partitioned slices.
    """
    previous_dpd = F.col("in_force.days_past_due")
    crosses_threshold = (
        F.col("period_end_date") >= F.col("in_force.period_end_date")
    ) & (previous_dpd < threshold)
    return (
        greatest_before(
            reports,
            ["facility_id"],
            VERSION_COLUMNS,
            F.struct(*RECENCY_COLUMNS, "days_past_due"),
            "in_force",
        )
        .where(F.col("days_past_due") >= threshold)
        .withColumns(
            {
                "previous_dpd": previous_dpd,
                "is_alert": F.isnull("in_force") | crosses_threshold,
            }
        )
        .drop("in_force")
    )


def reevaluate_alerts(
    reports: DataFrame, new_reports: DataFrame, threshold: int = HIGH_RISK_DPD
) -> DataFrame:
    """Return the rows of ``evaluate_alerts(reports)`` that ``new_reports`` may have changed.

    Results before a facility's first new report are final, and of those reports only the one in effect matters.
    ``reports`` must include ``new_reports``. Duplicate reports are allowed.
    """
    affected_facilities = new_reports.groupBy("facility_id").agg(
        F.min("received_at").alias("reopened_at")
    )
    affected_reports = (
        left_join_salted(
            reports, affected_facilities, "facility_id", spread_by=FEED.key
        )
        .where("reopened_at IS NOT NULL")
        .selectExpr(
            *REPORT_COLUMNS,
            "if(received_at >= reopened_at, record_id, null) AS open_id",
        )
    )
    reports_to_evaluate = get_latest_records(
        affected_reports, ["facility_id", "open_id"], RECENCY_COLUMNS
    )
    return (
        evaluate_alerts(reports_to_evaluate, threshold)
        .where("open_id IS NOT NULL")
        .drop("open_id")
    )
