"""Queries that ingest and audit the archive of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.csv_audit import audit_headers, find_corrupt_lines
from loanlens.operators.features import build_latest_features
from loanlens.operators.frames import union_all
from loanlens.operators.profiling import key_copies, key_profile, log_key_profile
from loanlens.operators.validation import StagedBook
from loanlens.plans.common import OutputWriter
from loanlens.schemas import BOOK_TABLES, CSV_LINES, TRANSACTIONS, TableSpec
from loanlens.sources.book import stage_as_parquet, read_table
from loanlens.sources.deliveries import (
    read_delivered_book,
    read_delivered_table,
    unpack_deliveries,
)
from loanlens.workspace import checkpoint, new_scratch_path, scratch_folder, staging


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered transaction line into a typed row, setting unparseable fields to null."""
    landing_dir = _unpack_to_landing(
        spark, data_dir, new_scratch_path(spark, "landing"), TRANSACTIONS
    )
    return read_delivered_table(spark, landing_dir, TRANSACTIONS)


def load_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables from all deliveries and profile their keys, logging warnings for nulls and duplicates."""
    with scratch_folder(spark, "landing") as landing_dir:
        book = read_delivered_book(
            spark, _unpack_to_landing(spark, data_dir, landing_dir, *BOOK_TABLES)
        )
        profile = checkpoint(
            union_all(
                key_profile(key_copies(df, spec), spec) for spec, df in book.tables()
            )
        )
    log_key_profile(profile)
    return profile


def csv_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate all deliveries, then write the quarantined rows and the feature table."""
    with scratch_folder(spark, "landing") as landing_dir, staging(spark) as materialize:
        raw = read_delivered_book(
            spark, _unpack_to_landing(spark, data_dir, landing_dir, *BOOK_TABLES)
        )
        book = StagedBook(stage_as_parquet(raw, materialize), keep=materialize)
        writer = OutputWriter(spark, output_dir)
        writer.quarantines(book.quarantines)
        return writer.features(
            build_latest_features(book.recent_positions, book.accounts)
        )


def csv_corrupt_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every malformed line with its location and failure reason so that the data provider can fix it."""
    return OutputWriter(spark, output_dir).table(
        "corrupt_lines", find_corrupt_lines(read_table(spark, data_dir, CSV_LINES))
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the schema. Parsing is positional, so swapped columns would go undetected."""
    return audit_headers(read_table(spark, data_dir, CSV_LINES))


def _unpack_to_landing(
    spark: SparkSession, data_dir: str, landing_dir: str, *specs: TableSpec
) -> str:
    file_filter = F.col("file_name").isin([spec.file_name for spec in specs])
    unpack_deliveries(
        read_table(spark, data_dir, CSV_LINES).where(file_filter), landing_dir
    )
    return landing_dir
