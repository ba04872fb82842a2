"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, evaluating it starts no Python worker."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    unioned = union_all(dfs)
    return unioned.agg(*[F.max(column).alias(column) for column in unioned.columns])
