"""Queries that validate the loan book, quarantine rejected rows, and reconcile row counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import reconciliation
from loanlens.operators.dedup import deduplicate
from loanlens.operators.feed import get_latest_valid_records
from loanlens.operators.frames import union_all
from loanlens.operators.validation import Rules, StagedBook
from loanlens.plans.common import OutputWriter, load_book
from loanlens.schemas import FEED, TRANSACTIONS
from loanlens.sources.book import read_parquet_book, read_table
from loanlens.workspace import checkpoint, staging, run_concurrently


def dedup_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate transactions by facility and period, including the raw row count per key."""
    return deduplicate(read_table(spark, data_dir, TRANSACTIONS), TRANSACTIONS.key)


def valid_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated borrowers that have an id and a positive revenue."""
    return load_book(spark, data_dir).borrowers.valid


def valid_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated facilities that have an id, a valid borrower, a positive limit and a disbursement date."""
    return load_book(spark, data_dir).facilities.valid


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions that have a valid facility, a date, an exposure and days past due."""
    return load_book(spark, data_dir).transactions.valid


def facilities_of_valid_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated facilities that reference a valid borrower, ignoring the other validation rules."""
    return load_book(spark, data_dir).facilities.passing("invalid_borrower")


def transactions_of_valid_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions that reference a valid facility, ignoring the other validation rules."""
    return load_book(spark, data_dir).transactions.passing("invalid_facility")


def quarantine_borrowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected borrowers to CSV with rejection reasons."""
    return OutputWriter(spark, output_dir).quarantine(
        load_book(spark, data_dir).borrowers
    )


def quarantine_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected facilities, including those of rejected or unknown borrowers, to CSV with rejection reasons."""
    return OutputWriter(spark, output_dir).quarantine(
        load_book(spark, data_dir).facilities
    )


def quarantine_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected transactions, including those of invalid facilities, to CSV with rejection reasons."""
    return OutputWriter(spark, output_dir).quarantine(
        load_book(spark, data_dir).transactions
    )


def quarantine_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all three quarantine tables and count their rows by table and reason. A row can have several reasons."""
    quarantine_dfs = OutputWriter(spark, output_dir).quarantines(
        load_book(spark, data_dir).quarantines
    )
    reason = F.explode(F.split("reasons", ";")).alias("reason")
    reasons_df = union_all(
        df.select(F.lit(name).alias("table_name"), reason)
        for name, df in quarantine_dfs.items()
    )
    return reasons_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("row_count")
    )


def quarantine_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined transactions that a valid feed record has since replaced, and those still unresolved."""
    book = load_book(spark, data_dir)
    latest_valid_df = get_latest_valid_records(
        read_table(spark, data_dir, FEED), book.accounts
    )
    return reconciliation.count_repaired_transactions(
        book.transactions.quarantined, latest_valid_df
    )


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, duplicate, valid and quarantined rows per table in a dry run that writes no output."""
    return load_book(spark, data_dir).counts


def validate_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all three tables, write their quarantined rows, and return counts that reconcile to the raw input."""
    with staging(spark) as stage:
        book = StagedBook(read_parquet_book(spark, data_dir), periods=1, keep=stage)
        writer = OutputWriter(spark, output_dir)
        return run_concurrently(
            spark,
            lambda: checkpoint(book.counts),
            lambda: writer.quarantines(book.quarantines),
        )[0]


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined child rows for each missing or rejected parent key."""
    return reconciliation.find_orphan_keys(load_book(spark, data_dir))


def extra_rule_violations(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Rules] = reconciliation.PLAUSIBILITY_RULES,
) -> DataFrame:
    """Count the currently valid rows that each additional rule would reject. ``rules`` holds named rules per table."""
    return reconciliation.count_rule_violations(load_book(spark, data_dir), rules)


def facility_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each facility id is in the feature table and, if not, why it was excluded."""
    return reconciliation.get_facility_outcomes(load_book(spark, data_dir))
