"""End-to-end tests of the job on CSV input, through the library API and the CLI."""

import os
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from loanlens import cli
from loanlens.modeling.training import FOREST
from loanlens.plans.catalog import discover_queries
from loanlens.schemas import BOOK_TABLES
from tests.books import make_borrower, make_facility, position, write_csv_file
from tests.compare import assert_same_rows, get_expected_result

FACILITY_COUNT = 60


def write_sample_book(
    output_dir: Path, tier: str = "Prime", include_invalid: bool = False
) -> str:
    """Write a CSV loan book where every third facility becomes delinquent. Odd-numbered facilities are in ``tier``."""
    borrowers = [make_borrower("B0", tier="Subprime"), make_borrower("B1", tier=tier)]
    facilities = [make_facility(f"F{i}", f"B{i % 2}") for i in range(FACILITY_COUNT)]
    transactions = [
        position(period, dpd=30 * period * (i % 3 == 0), facility_id=f"F{i}")
        for i in range(FACILITY_COUNT)
        for period in range(5)
    ]
    if include_invalid:
        borrowers.append(make_borrower("B2", revenue="n/a"))
        facilities.append(make_facility("orphan", "B2"))
        transactions.append(position(facility_id="orphan"))
    for spec, rows in zip(BOOK_TABLES, (borrowers, facilities, transactions)):
        write_csv_file(output_dir, spec, rows)
    return str(output_dir)


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(discover_queries())


def test_cli_query_writes_tables_to_output_dir(spark, small_dir, tmp_path):
    cli.main(["query", "feature_table", small_dir, "--output-dir", str(tmp_path)])
    assert_same_rows(
        pq.read_table(tmp_path / "feature_table"),
        get_expected_result("feature_table", small_dir),
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "watchlist", small_dir, "--output-dir", str(tmp_path)])


def test_cli_query_saves_result(spark, small_dir, tmp_path):
    cli.main(["query", "valid_borrowers", small_dir, "--save", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        get_expected_result("valid_borrowers", small_dir),
    )


@pytest.mark.parametrize("arguments", [["snapshots"], ["scores", "--book", "book"]])
def test_cli_follow_exits_on_missing_required_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(["follow", arguments[0], "landing", "out", *arguments[1:]])
