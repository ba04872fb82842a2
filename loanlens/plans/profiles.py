"""Queries that profile the raw tables before deduplication and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import profiling
from loanlens.operators.frames import union_all
from loanlens.schemas import BORROWERS, FACILITIES, FEED, TRANSACTIONS
from loanlens.sources.book import read_parquet_book, read_table, get_storage_name

SKETCHED_KEYS = {
    BORROWERS.name: {"borrower_id": BORROWERS.key},
    FACILITIES.name: {"facility_id": FACILITIES.key, "borrower_id": BORROWERS.key},
    TRANSACTIONS.name: {
        "facility_id": FACILITIES.key,
        "facility_period": TRANSACTIONS.key,
    },
}
FOREIGN_KEYS = (
    (FACILITIES, "borrower_id"),
    (TRANSACTIONS, "facility_id"),
    (FEED, "facility_id"),
)


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each table."""
    return union_all(
        df.agg(F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count"))
        for spec, df in read_parquet_book(spark, data_dir).tables()
    )


def profile_key_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and null rate of each key column."""
    book = read_parquet_book(spark, data_dir)
    return union_all(
        profiling.null_profile(df, spec, spec.key) for spec, df in book.tables()
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the three tables."""
    book = read_parquet_book(spark, data_dir)
    return union_all(profiling.column_profile(df, spec) for spec, df in book.tables())


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys, distinguishing exact duplicates from conflicting versions."""
    book = read_parquet_book(spark, data_dir)
    return union_all(profiling.repeated_keys(df, spec) for spec, df in book.tables())


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key cardinality per table, as a cheap first check on a very large delivery."""
    book = read_parquet_book(spark, data_dir)
    return union_all(
        profiling.sketch_keys(df, spec, SKETCHED_KEYS[spec.name])
        for spec, df in book.tables()
    )


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed borrower and facility keys in the raw data, which indicate excessive redelivery or concentration."""
    return union_all(
        profiling.heavy_values(read_table(spark, data_dir, spec), column).select(
            F.lit(f"{get_storage_name(spec)}.{column}").alias("source_column"),
            "key_value",
            F.col("key_rows").alias("approx_rows"),
            "table_rows",
        )
        for spec, column in FOREIGN_KEYS
    )
