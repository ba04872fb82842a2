"""Data loaders and output writers shared across queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling.splits import with_holdout_split
from loanlens.operators import reports
from loanlens.operators.bureau import get_scored_facilities
from loanlens.operators.features import build_latest_features, with_proxy_label
from loanlens.operators.validation import ValidatedTable, ValidatedBook
from loanlens.schemas import BUREAU_SCORES
from loanlens.sources.book import read_parquet_book, read_table
from loanlens.sources.csv_files import store_csv
from loanlens.sources.parquet_files import store_parquet
from loanlens.workspace import map_concurrently, new_scratch_path

QUARANTINE = "quarantine"
FEATURES = "feature_table"
SCORES = "scored_portfolio"
SUMMARY = "portfolio_summary"


def load_book(spark: SparkSession, data_dir: str) -> ValidatedBook:
    """Load the loan book from ``data_dir``. Validation is evaluated lazily."""
    return ValidatedBook(read_parquet_book(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table for ``data_dir`` without materializing it."""
    return build_book_features(load_book(spark, data_dir))


def load_bureau_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities in ``data_dir`` with their latest bureau score, without materializing the result."""
    return get_scored_facilities(
        load_features(spark, data_dir), read_table(spark, data_dir, BUREAU_SCORES)
    )


def build_book_features(book: ValidatedBook) -> DataFrame:
    """Build the feature table from a validated loan book."""
    return build_latest_features(book.positions, book.accounts)


def label_and_split(features: DataFrame) -> DataFrame:
    """Add the proxy label and the standard holdout split required by the scoring models."""
    return with_holdout_split(with_proxy_label(features))


class OutputWriter:
    """Writes to an output directory. Each method overwrites its output, even with no rows, and returns what it wrote."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, "outputs")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        return store_parquet(df, self.path(name), partition_by)

    def quarantine(self, table: ValidatedTable) -> DataFrame:
        return store_csv(
            table.quarantined, self.path(f"{QUARANTINE}/{table.spec.name}")
        )

    def quarantines(
        self, quarantined_dfs: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write each table's quarantined rows concurrently and return them keyed by table name."""
        paths = {name: self.path(f"{QUARANTINE}/{name}") for name in quarantined_dfs}
        return dict(
            zip(
                paths,
                map_concurrently(
                    self.spark,
                    lambda name: store_csv(quarantined_dfs[name], paths[name]),
                    paths,
                ),
            )
        )

    def features(self, df: DataFrame) -> DataFrame:
        return self.table(FEATURES, df)

    def scores(self, df: DataFrame) -> DataFrame:
        return self.table(SCORES, df, partition_by="risk_tier")

    def summary(self, scored_df: DataFrame) -> DataFrame:
        """Write the portfolio summary as a single sorted CSV file and print its first rows."""
        summary_df = store_csv(
            reports.as_single_sorted_file(reports.summary(scored_df)),
            self.path(SUMMARY),
        )
        reports.summary_head(summary_df).show(
            reports.SUMMARY_ROWS_SHOWN, truncate=False
        )
        return summary_df
