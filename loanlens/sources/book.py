"""Read and write the three raw loan book tables as a directory of Parquet tables or CSV files."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.schemas import BOOK_TABLES, TRANSACTIONS, RawBook, TableSpec
from loanlens.sources.csv_files import read_csv, write_csv
from loanlens.workspace import Stage, map_concurrently


def get_storage_name(spec: TableSpec) -> str:
    """Return the name a table is stored under in the data directory."""
    return "loan_transactions" if spec == TRANSACTIONS else spec.name


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table from the data directory, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(spec.schema).parquet(
        f"{data_dir}/{get_storage_name(spec)}.parquet"
    )


def read_parquet_book(spark: SparkSession, data_dir: str) -> RawBook:
    """``borrowers.parquet``, ``facilities.parquet`` and ``loan_transactions.parquet`` of a folder."""
    return RawBook(*(read_table(spark, data_dir, spec) for spec in BOOK_TABLES))


def read_csv_book(
    spark: SparkSession,
    data_dir: str,
    *,
    check_header: bool = False,
    multi_line: bool = False,
) -> RawBook:
    """Read ``borrowers.csv``, ``facilities.csv`` and ``transactions.csv``, each a file or a directory of part files."""
    return RawBook(
        *(
            read_csv(
                spark,
                f"{data_dir}/{spec.file_name}",
                spec,
                check_header=check_header,
                multi_line=multi_line,
            )
            for spec in BOOK_TABLES
        )
    )


def stage_as_parquet(book: RawBook, stage: Stage) -> RawBook:
    """Materialize a CSV-backed loan book as Parquet using ``stage``, because validation scans some columns repeatedly."""
    return RawBook(*map_concurrently(book.borrowers.sparkSession, stage, book))


def write_csv_book(book: RawBook, output_dir: str) -> None:
    """Export a loan book unchanged, in the layout that ``read_csv_book`` expects."""
    dfs_by_path = {
        f"{output_dir}/{spec.file_name}": df.select(spec.columns)
        for spec, df in book.tables()
    }
    map_concurrently(
        book.borrowers.sparkSession,
        lambda path: write_csv(dfs_by_path[path], path),
        dfs_by_path,
    )
