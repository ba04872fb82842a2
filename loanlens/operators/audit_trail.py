"""Version history (SCD Type 2) of every period, with each version's validity interval.

A period with no feed records has a single version. Most others have a few entries, which a single sort can order.
The number of corrections per period is unbounded, however, so the entries of hot keys are sorted in chunks.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.feed import VERSION_COLUMNS, with_null_version
from loanlens.operators.frames import union_all
from loanlens.operators.running import greatest_before, running_totals
from loanlens.operators.skew import find_hot_keys, null_safe_isin
from loanlens.schemas import TRANSACTIONS
from loanlens.workspace import Stage, stage


def versions(start: DataFrame, records: DataFrame, keep: Stage = stage) -> DataFrame:
    """Build the version history from valid ``start`` transactions and accepted feed ``records``, both deduplicated.

    A record creates a version unless its values equal the previous entry's. ``known_from`` is null for the initial
    history, and ``known_until`` is null for the current version. ``records`` should be materialized. ``start`` is
    read once and materialized by ``keep``, and is not shuffled if it is already partitioned by facility.
    """
    key_columns = TRANSACTIONS.key
    # Each facility's set is bounded by the number of calendar dates.
    updated_dates = records.groupBy("facility_id").agg(
        F.collect_set("period_end_date").alias("dates")
    )
    is_updated_expr = "array_contains(dates, period_end_date) <=> true AS is_touched"
    flagged = keep(
        start.join(updated_dates, "facility_id", "left").selectExpr(
            *TRANSACTIONS.columns, is_updated_expr
        )
    )
    entries = records.unionByName(
        with_null_version(flagged.where("is_touched").drop("is_touched"))
    )
    if hot_keys := find_hot_keys(
        records.withColumn("period", F.struct(*key_columns)), "period"
    ):
        # Filtering on the two columns separately may match extra periods, but lets the scans skip most rows.
        facility_ids, dates = map(set, zip(*hot_keys))
        is_hot = null_safe_isin("facility_id", facility_ids) & null_safe_isin(
            "period_end_date", dates
        )
        histories = [
            _build_version_history(entries.where(~is_hot)),
            _build_version_history(entries.where(is_hot), small_groups=False),
        ]
    else:
        histories = [_build_version_history(entries)]
    unchanged = flagged.where("NOT is_touched").withColumn("version_no", F.lit(1))
    return union_all([*histories, unchanged]).select(
        *key_columns,
        "version_no",
        *TRANSACTIONS.value_columns,
        "record_id",
        "known_from",
        "known_until",
    )


def get_transactions_as_of(audit_trail: DataFrame, as_of: datetime) -> DataFrame:
    """Return the transactions as of a timestamp, including records received at exactly that time."""
    has_started = F.isnull("known_from") | (F.col("known_from") <= as_of)
    not_superseded = F.isnull("known_until") | (F.col("known_until") > as_of)
    return audit_trail.where(has_started & not_superseded).select(TRANSACTIONS.columns)


def _build_version_history(entries: DataFrame, small_groups: bool = True) -> DataFrame:
    """Return the entries that create a new version of their period, with the version number and validity interval."""
    key_columns = list(TRANSACTIONS.key)
    values = F.struct(*TRANSACTIONS.value_columns)
    changes = (
        greatest_before(
            entries,
            key_columns,
            VERSION_COLUMNS,
            F.struct(*VERSION_COLUMNS, values.alias("values")),
            "previous",
            small_groups,
        )
        .where(~values.eqNullSafe(F.col("previous.values")))
        .select(*entries.columns, F.lit(1).alias("versions"))
    )
    numbered = running_totals(
        changes, key_columns, VERSION_COLUMNS, ["versions"], small_groups
    ).selectExpr(
        *TRANSACTIONS.columns,
        "record_id",
        "received_at AS known_from",
        "int(running_versions) AS version_no",
    )
    if small_groups:
        version_window = Window.partitionBy(key_columns).orderBy(
            "known_from", "record_id"
        )
        return numbered.withColumn(
            "known_until", F.lead("known_from").over(version_window)
        )
    next_versions = numbered.selectExpr(
        *key_columns, "version_no - 1 AS version_no", "known_from AS known_until"
    )
    return numbered.join(
        next_versions.where("version_no > 0"), [*key_columns, "version_no"], "left"
    )
