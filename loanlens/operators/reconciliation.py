"""Reconciliation of validation results: rejection causes, facility outcomes and the impact of stricter rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.frames import union_all
from loanlens.operators.validation import (
    POSITION_RULES,
    ValidatedTable,
    Rules,
    ValidatedBook,
    passes,
    passes_all,
)
from loanlens.schemas import BORROWERS, FACILITIES, TRANSACTIONS, TableSpec

# Plausibility rules that default validation does not enforce.
PLAUSIBILITY_RULES = {
    BORROWERS.name: {
        "unknown_tier": "risk_tier IN ('Prime', 'Near-Prime', 'Subprime')",
    },
    FACILITIES.name: {
        "unknown_type": "facility_type IN ('Term Loan', 'Revolver', 'ABL')",
        "rate_out_of_range": "interest_rate BETWEEN 0 AND 1",
        "matures_before_disbursement": "maturity_date >= disbursement_date",
    },
    TRANSACTIONS.name: {
        "negative_dpd": "days_past_due >= 0",
        "negative_payment": "actual_payment >= 0",
        "period_before_disbursement": "period_end_date >= disbursement_date",
    },
}


def count_rule_violations(book: ValidatedBook, rules: Mapping[str, Rules]) -> DataFrame:
    """Count the valid rows that each named rule would reject. Each table is scanned once for all its rules."""
    with_parents = {
        BORROWERS.name: book.borrowers.valid,
        FACILITIES.name: book.accounts,
        TRANSACTIONS.name: book.positions.join(book.accounts, "facility_id"),
    }
    return union_all(
        _count_table_violations(with_parents[table], table, rules[table])
        for table in rules
        if rules[table]
    )


def find_orphan_keys(book: ValidatedBook) -> DataFrame:
    """Find foreign keys in deduplicated child rows that have no valid parent, with the cause and child row count."""
    # A transaction's foreign key is part of its primary key, so it does not matter which duplicate is kept.
    transaction_keys = book.raw.transactions.select(*TRANSACTIONS.key).distinct()
    return union_all(
        [
            _find_table_orphan_keys(
                book.borrowers, FACILITIES, book.facility_survivors
            ),
            _find_table_orphan_keys(book.facilities, TRANSACTIONS, transaction_keys),
        ]
    )


def get_facility_outcomes(book: ValidatedBook) -> DataFrame:
    """Report whether each facility id in the raw book reached the feature table and, if not, why."""
    transaction_counts = book.transaction_survivors.groupBy("facility_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.count_if(passes_all(POSITION_RULES)).alias("sound_rows"),
    )
    outcome = (
        F.when(F.isnull("is_valid"), "unknown_facility")
        .when(~F.col("is_valid"), "quarantined")
        .when(F.isnull("raw_rows"), "no_history")
        .when(F.col("sound_rows") == 0, "no_valid_history")
        .otherwise("featured")
    )
    return (
        book.facilities.rows.join(transaction_counts, "facility_id", "full")
        .where("facility_id IS NOT NULL")
        .select(
            "facility_id",
            outcome.alias("outcome"),
            F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
            F.coalesce(F.when(F.col("is_valid"), F.col("sound_rows")), F.lit(0)).alias(
                "valid_rows"
            ),
        )
    )


def count_repaired_transactions(
    quarantined: DataFrame, feed_records: DataFrame
) -> DataFrame:
    """Count quarantined transactions per set of ``reasons``, and how many the feed has since corrected.

    ``feed_records`` holds the accepted records, one per facility and period. Open rows still need a correction.
    """
    repaired_count = F.count("record_id")
    return (
        quarantined.join(feed_records, list(TRANSACTIONS.key), "left")
        .groupBy("reasons")
        .agg(
            F.count("*").alias("quarantined_rows"),
            repaired_count.alias("repaired_rows"),
            (F.count("*") - repaired_count).alias("open_rows"),
            F.max("received_at").alias("last_repaired_at"),
        )
    )


def _count_table_violations(df: DataFrame, table_name: str, rules: Rules) -> DataFrame:
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(~passes(rule)).alias("failed_rows"),
        )
        for name, rule in rules.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _find_table_orphan_keys(
    parents: ValidatedTable, child_spec: TableSpec, children: DataFrame
) -> DataFrame:
    parent_id = F.col(parents.spec.key[0]).alias("parent_id")
    child_counts = children.groupBy(parent_id).agg(F.count("*").alias("child_rows"))
    cause = (
        F.when(F.isnull("parent_id"), "null_id")
        .when(F.isnull("is_valid"), "unknown")
        .otherwise("quarantined")
    )
    return (
        child_counts.join(
            parents.rows.select(parent_id, "is_valid"), "parent_id", "left"
        )
        .where("is_valid IS NOT TRUE")
        .select(
            F.lit(child_spec.name).alias("child_table"),
            "parent_id",
            cause.alias("cause"),
            "child_rows",
        )
    )
