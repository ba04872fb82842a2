"""Parquet outputs that are fully overwritten on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanlens.schemas import TEXT

# File systems limit names to 255 bytes, and escaping can triple a value's length.
MAX_FOLDER_VALUE_BYTES = 64
# Prefix shared by Spark's default partition for nulls and by hashed partition values.
RESERVED_PREFIX = "__"


def store_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return the stored rows, preserving column order.

    All existing partitions are removed, even if the session uses dynamic partition overwrite. Rows are not
    shuffled by the partition column, so a heavily skewed value is still written by all tasks.

    String partition values that are empty, too long or start with ``RESERVED_PREFIX`` are hashed in the directory
    name. The original value is stored in the ``<partition_by>_text`` column, which is otherwise null.
    """
    output_df = df
    if text_column := _text_column(df.schema, partition_by):
        value = F.col(partition_by)
        needs_hash = ~F.octet_length(value).between(
            1, MAX_FOLDER_VALUE_BYTES
        ) | value.startswith(RESERVED_PREFIX)
        partition_value = F.when(
            needs_hash, F.concat(F.lit(RESERVED_PREFIX), F.sha2(value, 256))
        ).otherwise(value)
        output_df = df.withColumns(
            {partition_by: partition_value, text_column: F.when(needs_hash, value)}
        )
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return read_stored_parquet(df.sparkSession, path, df.schema, partition_by)


def read_stored_parquet(
    spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None
) -> DataFrame:
    """Read the ``schema`` columns of a table written by ``store_parquet``, restoring hashed partition values."""
    text_column = _text_column(schema, partition_by)
    if not text_column:
        return spark.read.schema(schema).parquet(path).select(schema.names)
    stored_df = spark.read.schema(
        StructType([*schema, StructField(text_column, TEXT)])
    ).parquet(path)
    return stored_df.withColumn(
        partition_by, F.coalesce(text_column, partition_by)
    ).select(schema.names)


def _text_column(schema: StructType, partition_by: str | None) -> str | None:
    return (
        f"{partition_by}_text"
        if partition_by and schema[partition_by].dataType == TEXT
        else None
    )
