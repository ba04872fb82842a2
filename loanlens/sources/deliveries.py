"""Read a landing directory with one subdirectory per delivery, and unpack archived CSV lines into it.

Two layouts are supported: ``<delivery>/transactions.csv`` as uploaded by a sender, and
``delivery=<delivery>/file_name=transactions.csv/...`` as written by ``unpack_deliveries``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.schemas import BOOK_TABLES, RawBook, TableSpec
from loanlens.sources.csv_files import parse_lines, read_csv
from loanlens.sources.landing import create_file_stream_reader
from loanlens.workspace import SUCCESS_MARKER_OPTIONS, find_paths

LINES_PER_PART = 250_000
MISSING_HEADER = "missing header"


def unpack_deliveries(
    lines_df: DataFrame,
    landing_dir: str,
    lines_per_part: int = LINES_PER_PART,
    mode: str = "append",
) -> None:
    """Write archived lines (see ``schemas.CSV_LINES``) to a landing directory as files.

    Files are split into parts by line number so that a large delivery is written in parallel. Every part starts
    with the file's header. A missing header is replaced with a placeholder, because readers would otherwise skip
    the first record.
    """
    file_cols = ["delivery", "file_name"]
    partition_cols = [*file_cols, "part"]
    is_header = F.col("line_no") == 1
    parts_df = lines_df.select(
        *file_cols,
        F.floor(F.col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )

    header = F.min(F.when(is_header, F.col("line_text")))
    headers_df = (
        parts_df.groupBy(partition_cols)
        .agg(header.alias("header"))
        .select(
            *partition_cols,
            F.coalesce(
                F.min("header").over(Window.partitionBy(file_cols)),
                F.lit(MISSING_HEADER),
            ).alias("line_text"),
        )
    )
    (
        parts_df.where(~is_header)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode(mode)
        .options(
            **SUCCESS_MARKER_OPTIONS,
            maxRecordsPerFile=0,
            partitionOverwriteMode="static",
        )
        .partitionBy(partition_cols)
        .text(landing_dir)
    )


def read_delivered_table(
    spark: SparkSession, landing_dir: str, spec: TableSpec
) -> DataFrame:
    """Read one table from all deliveries with ``read_csv``. Return an empty DataFrame if no files match."""
    pattern = _file_pattern(landing_dir, spec)
    return (
        read_csv(spark, pattern, spec)
        if find_paths(spark, pattern)
        else spark.createDataFrame([], spec.schema)
    )


def read_delivered_book(spark: SparkSession, landing_dir: str) -> RawBook:
    """Read all deliveries into a single book, ignoring files with unrecognized names."""
    return RawBook(
        *(read_delivered_table(spark, landing_dir, spec) for spec in BOOK_TABLES)
    )


def read_delivery_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read one table's files as a stream, adding the delivery name as a ``delivery`` column."""
    lines_df = create_file_stream_reader(spark, bytes_per_batch).text(
        _file_pattern(landing_dir, spec)
    )
    return parse_lines(
        lines_df,
        spec,
        _delivery_name(F.col("_metadata.file_path"), spec).alias("delivery"),
    )


def _file_pattern(landing_dir: str, spec: TableSpec) -> str:
    return f"{landing_dir}/*/{{{spec.file_name},file_name={spec.file_name}}}"


def _delivery_name(uri: Column, spec: TableSpec) -> Column:
    """Extract the delivery directory name from a file URI.

    Names written by Spark are escaped twice: once as partition values and again in the URI.
    """
    partition_value = F.regexp_extract(
        uri, rf"/delivery=([^/]*)/file_name=\Q{spec.file_name}\E/", 1
    )
    parent_dir_name = F.substring_index(
        F.regexp_extract(uri, rf"\A(.*)/\Q{spec.file_name}\E(?:/|\z)", 1), "/", -1
    )
    return (
        F.when(partition_value == "", _unescape(parent_dir_name))
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(_unescape(_unescape(partition_value)))
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
