"""Data quality checks on archived CSV lines (``schemas.CSV_LINES``), for reporting errors back to the sender."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.cells import cell_text, is_blank, typed_cell
from loanlens.operators.joins import build_key_filter
from loanlens.schemas import BOOK_TABLES, CSV_LINES, TEXT, TableSpec
from loanlens.sources.csv_files import with_cells

# Every line is split into as many cells as the widest table has, so a single scan covers all file types.
MAX_COLUMN_COUNT = max(len(spec.columns) for spec in BOOK_TABLES)


def find_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with too few, too many or unparseable cells, with their ``problem`` and ``bad_columns``."""
    expected_count = _lookup_by_file(lambda spec: len(spec.columns))
    count_diff = F.col("surplus")
    problem = (
        F.when(count_diff < 0, "too_few_cells")
        .when(count_diff > 0, "too_many_cells")
        .otherwise("bad_cell")
    )
    data_lines = lines.where(
        expected_count.isNotNull() & (F.col("line_no") != 1) & ~is_blank("line_text")
    )
    return (
        with_cells(data_lines, "line_text", MAX_COLUMN_COUNT)
        .withColumns(
            {
                "surplus": F.size("cells") - expected_count,
                "bad_columns": _lookup_by_file(_unparseable_columns),
            }
        )
        .where((count_diff != 0) | (F.col("bad_columns") != ""))
        .select(
            *CSV_LINES.columns,
            problem.alias("problem"),
            F.nullif("bad_columns", F.lit("")).alias("bad_columns")
        )
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Validate each delivered file's header against its schema, and count its data lines and repeated headers.

    Grouping identical lines first finds repeated headers without joining the header to every line of a large file. If
    the archive has few distinct headers, lines matching none of them form one group, so their text is not shuffled.
    """
    file_key = ["delivery", "file_name"]
    is_header = F.col("line_no") == 1
    header_filter = build_key_filter(lines.where(is_header), "line_text")
    candidate_text = (
        F.col("line_text")
        if header_filter is None
        else F.when(header_filter, F.col("line_text"))
    )
    distinct_lines = lines.groupBy(*file_key, candidate_text.alias("line_text")).agg(
        F.bool_or(is_header).alias("is_header"),
        F.count_if(~is_header & ~is_blank("line_text")).alias("data_lines"),
    )
    status = _header_status(
        F.col("header"), _lookup_by_file(lambda spec: ",".join(spec.columns))
    )
    return (
        distinct_lines.groupBy(
            *file_key, F.when(F.col("is_header"), F.col("line_text")).alias("header")
        )
        .agg(F.sum("data_lines").alias("lines"))
        .groupBy(file_key)
        .agg(
            F.min("header").alias("header"),
            F.sum("lines").alias("data_lines"),
            F.coalesce(F.min_by("lines", "header"), F.lit(0)).alias("repeated_headers"),
        )
        .select(
            *file_key, status.alias("header_status"), "data_lines", "repeated_headers"
        )
    )


def _lookup_by_file(get_value: Callable[[TableSpec], object]) -> Column:
    """Return ``get_value(spec)`` for the table matching each line's file name, or null for unknown files."""
    return F.coalesce(
        *[
            F.when(F.col("file_name") == spec.file_name, get_value(spec))
            for spec in BOOK_TABLES
        ]
    )


def _unparseable_columns(spec: TableSpec) -> Column:
    cells = [cell_text("cells", position) for position in range(MAX_COLUMN_COUNT)]
    bad_columns = [
        F.when((cell != "") & F.isnull(typed_cell(cell, data_type)), column)
        for cell, (column, data_type) in zip(cells, spec.types.items())
        if data_type != TEXT
    ]
    return F.concat_ws(",", *bad_columns)


def _header_status(header: Column, expected: Column) -> Column:
    lowercased = F.translate(header, string.ascii_uppercase, string.ascii_lowercase)
    return (
        F.when(expected.isNull(), "unknown_file")
        .when(header.isNull(), "missing")
        .when(header == expected, "ok")
        .when(lowercased == expected, "case_differs")
        .when(
            F.sort_array(F.split(lowercased, ","))
            == F.sort_array(F.split(expected, ",")),
            "reordered",
        )
        .otherwise("wrong")
    )
