"""Schemas and natural keys of the loan book tables, with columns in file order.

A borrower has facilities (loans or credit lines) and a facility has transactions. A transaction is the facility's
position at the end of a period, not a ledger entry. Every column is nullable and no key is enforced, because the
schemas describe raw input before validation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, natural key and typed columns."""

    name: str
    key: tuple[str, ...]
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def value_columns(self) -> list[str]:
        return [column for column in self.types if column not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column, data_type) for column, data_type in self.types.items()]
        )

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


BORROWERS = TableSpec(
    name="borrowers",
    key=("borrower_id",),
    types={
        "borrower_id": TEXT,
        "industry": TEXT,
        "risk_tier": TEXT,
        "annual_revenue": DOUBLE,
        "years_in_business": INT,
        "onboarding_date": DATE,
    },
)

FACILITIES = TableSpec(
    name="facilities",
    key=("facility_id",),
    types={
        "facility_id": TEXT,
        "borrower_id": TEXT,
        "facility_type": TEXT,
        "credit_limit": DOUBLE,
        "interest_rate": DOUBLE,
        "disbursement_date": DATE,
        "maturity_date": DATE,
        "collateral_value": DOUBLE,
    },
)

TRANSACTIONS = TableSpec(
    name="transactions",
    key=("facility_id", "period_end_date"),
    types={
        "facility_id": TEXT,
        "period_end_date": DATE,
        "scheduled_payment": DOUBLE,
        "actual_payment": DOUBLE,
        "outstanding_exposure": DOUBLE,
        "days_past_due": INT,
    },
)

# In dependency order: parent tables precede child tables.
BOOK_TABLES = (BORROWERS, FACILITIES, TRANSACTIONS)

# Transactions sent after the history cutoff. Rows that share a record_id are redeliveries of the same record.
FEED = TableSpec(
    name="transaction_feed",
    key=("record_id",),
    types={"record_id": LONG, "received_at": TIMESTAMP, **TRANSACTIONS.types},
)

# Third-party credit bureau scores, from 0 to 1; higher is riskier.
BUREAU_SCORES = TableSpec(
    name="bureau_scores",
    key=("facility_id", "score_date"),
    types={"facility_id": TEXT, "score_date": DATE, "bureau_score": DOUBLE},
)

# An archive of delivered CSV files, one row per line. Line 1 of a file is its header.
CSV_LINES = TableSpec(
    name="csv_lines",
    key=("line_id",),
    types={
        "line_id": LONG,
        "delivery": TEXT,
        "file_name": TEXT,
        "line_no": LONG,
        "line_text": TEXT,
    },
)


class RawBook(NamedTuple):
    """The unvalidated loan book tables, which may contain duplicate keys, nulls and orphan records."""

    borrowers: DataFrame
    facilities: DataFrame
    transactions: DataFrame

    def tables(self) -> Iterator[tuple[TableSpec, DataFrame]]:
        return zip(BOOK_TABLES, self)
