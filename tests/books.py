"""Small loan books for tests. All rows, including the malformed CSV lines, are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.schemas import (
    BOOK_TABLES,
    BORROWERS,
    BUREAU_SCORES,
    CSV_LINES,
    FACILITIES,
    FEED,
    TRANSACTIONS,
    RawBook,
    TableSpec,
)
from loanlens.sources.book import get_storage_name

NAN, INF = float("nan"), float("inf")
START = date(2024, 1, 1)
FEED_START = datetime(2025, 1, 1, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "back\\slash\\",
    "#note",
    "Café",
    "Café",
    "Ａ",
    "\U0001f3e6",
]
EDGE_CASE_TIERS = ["", None, "prime", "Subprime ", "A/B=1%", "007"]
EDGE_CASE_AMOUNTS = [None, 0.0, -0.0, -5.0, 0.005, 2.675, 1.005, 1e-9]
EXTREME_AMOUNTS = [NAN, INF, -INF, 1e15, -1e20, 9.99e14]
EDGE_CASE_DAYS = [None, -5, 1, 30, 31, 59, 60, 61, 89, 90, 91, 999, 2**31 - 1, -(2**31)]
EDGE_CASE_CELLS = [
    "",
    '""',
    "n/a",
    "$9.5",
    '"1,200.50"',
    "30.0",
    "0030",
    "+7",
    "-0",
    "99999999999",
    "2147483648",
    "1.25E+05",
]
EDGE_CASE_CELLS += [
    '"12"',
    ".5",
    "5.",
    "12d",
    "0x1p3",
    "1e",
    "2024-02-30",
    "2024-1-2",
    "01/02/2024",
    "2024-01-02x",
    "٣",
]
PATHOLOGICAL_LINES = [
    "\t",
    "\t",
    " \x00 ",
    "wide,2024-01-31,1,2,3,4" + ",5" * 25_000,
    '"a,b",' * 25_000,
]


def period_date(number: int) -> date:
    return START + timedelta(days=30 * number)


def make_borrower(
    borrower_id="B1",
    industry="Retail",
    tier="Prime",
    revenue=1e6,
    years=5,
    onboarded=START,
) -> tuple:
    return borrower_id, industry, tier, revenue, years, onboarded


def make_facility(
    facility_id="F1",
    borrower_id="B1",
    facility_type="ABL",
    limit=1000.0,
    rate=0.12,
    disbursed=START,
) -> tuple:
    return (
        facility_id,
        borrower_id,
        facility_type,
        limit,
        rate,
        disbursed,
        date(2027, 1, 1),
        1500.0,
    )


def position(
    number=0, dpd=0, facility_id="F1", scheduled=30.0, paid=30.0, exposure=500.0
) -> tuple:
    return (
        facility_id,
        None if number is None else period_date(number),
        scheduled,
        paid,
        exposure,
        dpd,
    )


def make_feed_record(record_id: int, hour_offset: int, transaction: tuple) -> tuple:
    return record_id, FEED_START + timedelta(hours=hour_offset), *transaction


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable[tuple]
) -> DataFrame:
    spark_schema = (
        schema.schema if isinstance(schema, TableSpec) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(make_arrow_table(spark_schema, rows), spark_schema)


def make_raw_book(
    spark: SparkSession,
    borrowers=(make_borrower(),),
    facilities=(make_facility(),),
    transactions=(),
) -> RawBook:
    tables = zip(BOOK_TABLES, (borrowers, facilities, transactions))
    return RawBook(*(make_df(spark, spec, rows) for spec, rows in tables))


def write_data_dir(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write one Parquet file per table and return the directory path. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in (*BOOK_TABLES, FEED, BUREAU_SCORES, CSV_LINES):
        pq.write_table(
            make_arrow_table(spec.schema, tables.get(spec.name, [])),
            output_dir / f"{get_storage_name(spec)}.parquet",
        )
    return str(output_dir)


def format_csv_line(values: Iterable[object]) -> str:
    cells = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"\n') else cell
        for cell in cells
    )


def write_csv_file(output_dir: Path, spec: TableSpec, rows: Iterable[tuple]) -> None:
    output_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(format_csv_line(row) + "\n" for row in [spec.columns, *rows])
    (output_dir / spec.file_name).write_text(text, encoding="utf-8")


class EdgeCaseBook:
    """A random loan book with edge-case values and key skew: one borrower and one facility each hold a third of the rows.

    Non-finite and very large amounts are confined to one tier so that totals for the other tiers remain meaningful.
    """

    def __init__(self, seed: int, size: int = 150, include_extremes: bool = True):
        self.random = random.Random(seed)
        self.size = size
        self.extreme_ids = [f"X{i}" for i in range(12 if include_extremes else 0)]

    def tables(self) -> dict[str, list[tuple]]:
        borrowers = self._with_copies(self._borrowers(), 1)
        facilities = self._with_copies(self._facilities(), 1)
        transactions = self._with_copies(self._transactions(facilities), 2)
        return {
            BORROWERS.name: borrowers,
            FACILITIES.name: facilities,
            TRANSACTIONS.name: transactions,
            FEED.name: self._feed(transactions),
            BUREAU_SCORES.name: self._scores(transactions),
            CSV_LINES.name: self._lines(borrowers, facilities, transactions),
        }

    def _mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.06):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def _amount(
        self, base_amount: float, facility_id: str | None = None
    ) -> float | None:
        amount = self._mostly(round(base_amount, 2), EDGE_CASE_AMOUNTS)
        return (
            self._mostly(amount, EXTREME_AMOUNTS, 0.3)
            if facility_id in self.extreme_ids
            else amount
        )

    def _id(self, valid_id: str) -> str | None:
        return self._mostly(
            valid_id, [None, "", valid_id.lower(), f" {valid_id}", "nobody"], 0.04
        )

    def _borrowers(self) -> list[tuple]:
        choice = self.random.choice
        regular_rows = [
            (
                self._id(f"B{i}"),
                self._mostly(
                    choice(["Retail", "Retail", "Energy", "Media"]),
                    [*EDGE_CASE_TEXTS, None],
                    0.3,
                ),
                self._mostly(
                    choice(["Prime", "Near-Prime", "Subprime"]), EDGE_CASE_TIERS, 0.3
                ),
                self._amount(self.random.uniform(1e5, 1e8)),
                self._mostly(self.random.randint(1, 60), [None, -1, 0]),
                self._mostly(
                    date(2020, 1, 1), [None, date(1500, 3, 1), date(9999, 12, 31)]
                ),
            )
            for i in range(self.size // 2)
        ]
        return [
            *regular_rows,
            make_borrower("big"),
            make_borrower("extreme", "Extreme", "Extreme", NAN),
        ]

    def _facilities(self) -> list[tuple]:
        rows = [make_facility("busy", "big", disbursed=date(2022, 1, 31))]
        for facility_id in [*(f"F{i}" for i in range(self.size)), *self.extreme_ids]:
            borrower_id = self._mostly(
                self._id(f"B{self.random.randrange(self.size // 2)}"), ["big"], 1 / 3
            )
            facility_type = self._mostly(
                self.random.choice(["Term Loan", "Revolver", "ABL"]),
                [*EDGE_CASE_TEXTS, None],
                0.15,
            )
            disbursed = date(2022, 1, 1) + timedelta(days=self.random.randrange(1000))
            rows.append(
                (
                    *(
                        (facility_id, "extreme", "Extreme")
                        if facility_id in self.extreme_ids
                        else (self._id(facility_id), borrower_id, facility_type)
                    ),
                    self._amount(
                        self.random.choice(
                            [1000.0, 1234.5, self.random.uniform(500, 5e4)]
                        ),
                        facility_id,
                    ),
                    self._mostly(
                        round(self.random.uniform(0.06, 0.16), 4),
                        [None, 0.0, 1.0, 12.5, -0.1],
                        0.15,
                    ),
                    self._mostly(
                        disbursed,
                        [None, date(2023, 1, 31), date(2024, 2, 29), date(2025, 2, 1)],
                        0.15,
                    ),
                    self._mostly(
                        disbursed + timedelta(days=900),
                        [None, date(2016, 1, 1), date(2099, 12, 31)],
                        0.15,
                    ),
                    self._amount(self.random.uniform(0, 6e4), facility_id),
                )
            )
        return rows

    def _position(self, facility_id: str | None, period_end: date, dpd: int) -> tuple:
        return (
            facility_id and self._id(facility_id),
            self._mostly(
                period_end,
                [
                    None,
                    period_end - timedelta(days=400),
                    period_end.replace(day=1) - timedelta(days=1),
                ],
            ),
            self._amount(30.0, facility_id),
            self._amount(
                self.random.choice([0.0, 15.0] if dpd else [30.0, 37.04, 29.995, 2e4]),
                facility_id,
            ),
            self._amount(self.random.uniform(0, 2e4), facility_id),
            self._mostly(dpd, EDGE_CASE_DAYS, 0.1),
        )

    def _transactions(self, facilities: list[tuple]) -> list[tuple]:
        rows = []
        for facility_id, *_, disbursed, _, _ in facilities:
            dpd = 0
            for period in range(self.random.choice([0, 1, 3, 4, 7, 12, 24, 26])):
                dpd = max(0, dpd + self.random.choice([-30, -30, -60, 30, 30]))
                if self.random.random() < 0.93:
                    rows.append(
                        self._position(
                            facility_id,
                            (disbursed or START) + timedelta(days=30 * period),
                            dpd,
                        )
                    )
        hot_key_dates = [
            START + timedelta(days=self.random.randrange(-60, 60))
            for _ in range(len(rows) // 2)
        ]
        return rows + [
            self._position("busy", period_end, self.random.choice([0, 0, 45, 90]))
            for period_end in hot_key_dates
        ]

    def _with_copies(self, rows: list[tuple], n_key_columns: int) -> list[tuple]:
        reserved_ids = (*self.extreme_ids, "EXTREME", "BIG", "BUSY")
        regular_rows = [
            row for row in rows if str(row[0]).strip().upper() not in reserved_ids
        ]
        duplicates = self.random.choices(rows, k=len(rows) // 12)
        conflicts = []
        for row in self.random.choices(regular_rows, k=len(rows) // 12):
            prefix_len = self.random.randrange(n_key_columns, len(row))
            conflicts.append(
                row[:prefix_len] + self.random.choice(regular_rows)[prefix_len:]
            )
        return self.random.sample(
            rows + duplicates + conflicts, len(rows) + len(duplicates) + len(conflicts)
        )

    def _feed(self, transactions: list[tuple]) -> list[tuple]:
        records = []
        for record_id in self.random.sample(range(10**6), len(transactions) // 3):
            existing_row = self.random.choice(transactions)
            new_period_end = date(2025, 1, 1) + timedelta(
                days=self.random.choice([0, 14, 30, 31, 58, 70])
            )
            period_end = self._mostly(
                new_period_end, [existing_row[1] or new_period_end], 0.3
            )
            new_row = self._position(
                existing_row[0], period_end, self.random.choice([0, 0, 30, 60, 120])
            )
            records.append(
                make_feed_record(
                    record_id,
                    self.random.randrange(0, 1500, 7),
                    self._mostly(new_row, [existing_row], 0.1),
                )
            )
        records += self.random.choices(records, k=len(records) // 10)
        return self.random.sample(records, len(records))

    def _scores(self, transactions: list[tuple]) -> list[tuple]:
        edge_case_scores = [None, -1.0, 99.0, NAN, 0.0, -0.0, 1.0, 0.01, 0.5]
        rows = []
        for facility_id, period_end, *_ in self.random.choices(
            transactions, k=len(transactions) // 2
        ):
            score = round(self.random.random() ** 3, self.random.choice([1, 6]))
            rows.append(
                (facility_id, period_end, self._mostly(score, edge_case_scores, 0.2))
            )
        return rows

    def _lines(self, *tables: list[tuple]) -> list[tuple]:
        deliveries = ["001", "a b+c", "x/y=50%", "", "物流", "_late", "[old]*"]
        lines = [("001", "notes.txt", 1, "hello"), ("001", "notes.txt", 2, "hello")]
        for spec, rows in zip(BOOK_TABLES, tables):
            lines += [
                ("unbroken", spec.file_name, line_number, text)
                for line_number, text in enumerate(PATHOLOGICAL_LINES, 1)
            ]
            valid_header = ",".join(spec.columns)
            headers = [
                valid_header,
                valid_header.upper(),
                ",".join(reversed(spec.columns)),
                None,
                " ",
                f" {valid_header}",
                valid_header,
            ]
            for i, (delivery, header) in enumerate(
                zip(deliveries, self.random.sample(headers, len(headers)))
            ):
                texts = [header] + [
                    self._line(row, header or valid_header)
                    for row in rows[i :: len(deliveries)]
                ]
                lines += [
                    (delivery, spec.file_name, line_number, text)
                    for line_number, text in enumerate(texts, 1)
                    if text is not None
                ]
        return [
            (line_id, *line)
            for line_id, line in enumerate(self.random.sample(lines, len(lines)))
        ]

    def _line(self, row: tuple, header: str) -> str:
        cells = [
            self._mostly(
                format_csv_line([value]).replace("\n", " "), EDGE_CASE_CELLS, 0.02
            )
            for value in row
        ]
        cells = self._mostly(
            cells,
            [cells[:1], cells[:-1], [*cells, ""], [*cells, '"one, ""more"""']],
            0.04,
        )
        return self._mostly(
            ",".join(cells),
            ["", "   ", header, "END OF FILE", ",,,,,", "# remark"],
            0.03,
        )
