"""Read and write CSV files with a header row: comma-delimited, double-quoted where needed, embedded quotes doubled."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanlens.functions.cells import cell_text, is_blank, split_cells, typed_cell
from loanlens.schemas import TEXT, TableSpec

# Whitespace is significant: a padded id is distinct from the unpadded one.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With any non-default nullValue, Spark reads an unquoted empty cell as null and a quoted one as an empty string.
UNUSED_NULL_MARKER = "__UNUSED_NULL_MARKER__"


def with_cells(lines_df: DataFrame, line_col: str, num_columns: int) -> DataFrame:
    """Add ``cells`` using ``split_cells``. The explode stops filter pushdown from splitting each line more than once."""
    return lines_df.withColumn(
        "cells", F.explode_outer(F.array(split_cells(line_col, num_columns)))
    )


def parse_lines(
    lines_df: DataFrame,
    spec: TableSpec,
    *passthrough_cols: Column,
    check_header: bool = False,
) -> DataFrame:
    """Parse batch or streaming lines from Spark's text source into typed columns, preceded by ``passthrough_cols``."""
    num_columns = len(spec.columns)
    flagged_df = lines_df.select(
        F.struct(*passthrough_cols, "value").alias("line"),
        _is_first_line().alias("is_header"),
    )
    cells = [cell_text("cells", position) for position in range(num_columns)]
    is_data = ~F.col("is_header") & ~is_blank("line.value")
    if check_header:
        header_matches = (F.size("cells") == num_columns) & (
            F.lower(F.concat_ws(",", *cells)) == ",".join(spec.columns)
        )
        error_message = F.concat(
            F.lit(f"the header does not conform to {spec.name}: "),
            F.left("line.value", F.lit(1000)),
        )
        is_data = F.when(
            F.col("is_header") & ~header_matches, F.raise_error(error_message)
        ).otherwise(is_data)
    typed_cols = [
        typed_cell(cell, data_type).alias(name)
        for cell, (name, data_type) in zip(cells, spec.types.items())
    ]
    return (
        with_cells(flagged_df, "line.value", num_columns)
        .where(is_data)
        .select("line.*", *typed_cols)
        .drop("value")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    *,
    check_header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read input CSV files with a table's declared schema. ``path`` is a file, a directory or a glob pattern.

    Each file's first line and any lines containing only spaces are skipped; every other line produces a row. Cells map
    to columns by position: missing cells are null and any number of extra cells are dropped. An empty or malformed cell
    becomes null without affecting the rest of the row.

    ``check_header`` fails the read if a header's column names or order differ from the schema.
    ``multi_line`` allows line breaks inside quotes. It uses Spark's built-in CSV parser, which in this mode cannot
    split a file across tasks and fails on records with more than 20,480 cells.
    """
    if not multi_line:
        return parse_lines(
            spark.read.text(path, recursiveFileLookup=True),
            spec,
            check_header=check_header,
        )
    reader = spark.read.schema(
        StructType([StructField(column, TEXT) for column in spec.columns])
    ).options(**CSV_OPTIONS)
    raw_df = reader.csv(
        path,
        header=True,
        enforceSchema=not check_header,
        multiLine=True,
        recursiveFileLookup=True,
    )
    return raw_df.select(
        [
            typed_cell(column, data_type).alias(column)
            for column, data_type in spec.types.items()
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with one CSV file per partition, each with a header. An empty DataFrame still overwrites."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite", header=True)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, distinguishing empty strings from nulls."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(path, header=True, multiLine=True, nullValue=UNUSED_NULL_MARKER)


def store_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV directory and read back the written rows."""
    write_csv(df, path)
    return read_written_csv(df.sparkSession, path, df.schema)


def _is_first_line() -> Column:
    """Return a boolean column that flags the first line of each file in a text scan.

    The scan has no line numbers, and no built-in function can access the previous row without a shuffle. Instead, each
    line gets a file path hash (0 outside the file's first block), which a UDF compares with the previous line's. Only
    the hash is sent to Python; the text stays in the JVM.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.append(hashes[-1], batch.to_numpy())
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))

    path_hash = F.xxhash64("_metadata.file_path").bitwiseOR(1)
    first_block_hash = F.when(
        F.col("_metadata.file_block_start") == 0, path_hash
    ).otherwise(0)
    return differs_from_previous.asNondeterministic()(first_block_hash)
