"""Queries that reconcile each facility's expected payments and balances with the reported values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import ledger
from loanlens.plans.common import load_book

SCHEDULE_CUTOFF = date(2024, 12, 31)


def payment_schedule(
    spark: SparkSession, data_dir: str, cutoff: date = SCHEDULE_CUTOFF
) -> DataFrame:
    """Build each valid facility's schedule up to the cutoff: at most 24 instalments of 3% of the limit, 30 days apart."""
    return ledger.build_schedule(load_book(spark, data_dir).accounts, cutoff)


def schedule_reconciliation(
    spark: SparkSession, data_dir: str, cutoff: date = SCHEDULE_CUTOFF
) -> DataFrame:
    """Report each valid facility's missing, unscheduled and underpaid periods up to the cutoff."""
    book = load_book(spark, data_dir)
    return ledger.reconcile_schedule(book.positions, book.accounts, cutoff)


def dpd_from_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive days past due from missed payments and return it alongside the reported value."""
    return load_book(spark, data_dir).per_facility(ledger.derive_dpd)


def exposure_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each balance forward from its payments, floored at zero, and compute its drift from the reported exposure."""
    book = load_book(spark, data_dir)
    return ledger.roll_forward(book.positions, book.accounts)
