"""Data skew utilities: hot key detection and partition sizing.

These estimates only affect how rows are distributed across tasks, never query results, so they need not be exact.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key and default for the row count above which a key is considered hot.
HOT_ROWS_SETTING = "spark.loanlens.hotKeyRows"
HOT_ROWS = 100_000
MAX_HOT_KEYS = 10_000

# Expected sample count for a key at the hot threshold. A key with twice as many rows is almost never missed.
SAMPLES_PER_HOT_KEY = 50
# Lower-bound estimate of a row's size on disk.
BYTES_PER_ROW = 8

# Approximate maximum number of rows to sort per task.
TASK_ROWS = 500_000


class HotKeys(list):
    """A table's hot keys. ``table_rows`` is an upper estimate of its row count, or None if the scan was skipped."""

    def __init__(self, keys: Collection = (), table_rows: int | None = None):
        super().__init__(keys)
        self.table_rows = table_rows


def find_hot_keys(df: DataFrame, key: str, at_most: int = MAX_HOT_KEYS) -> HotKeys:
    """Return the values of ``key``, including null, whose row count exceeds ``HOT_ROWS_SETTING``, most frequent first.

    Eagerly scans the key column and shuffles a small sample of it. The scan is skipped if the table's files are too
    small to contain a hot key.
    """
    hot_threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))
    if _estimated_bytes(df) < hot_threshold * BYTES_PER_ROW:
        return HotKeys()
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / hot_threshold)
    # PySpark ignores the seed keyword argument unless fraction is also passed by keyword.
    sample = df.select(key).sample(fraction=fraction, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("count"), (F.grouping(key) == 1).alias("is_total")
    )
    hot_counts = counts.where(
        f"is_total OR count > {hot_threshold * fraction}"
    ).orderBy(F.desc("is_total"), F.desc("count"))
    top_rows = hot_counts.take(at_most + 1)
    sample_size = top_rows[0]["count"] if top_rows else 0
    # Add three standard deviations so that sampling error yields undersized rather than oversized partitions.
    table_rows = math.ceil(
        (sample_size + 3 * math.sqrt(sample_size * (1 - fraction))) / fraction
    )
    return HotKeys([row[key] for row in top_rows[1:]], table_rows)


def estimate_sort_partitions(
    df: DataFrame, weight: int = 1, table_rows: int | None = None
) -> int | None:
    """Return a partition count that keeps each partition within ``TASK_ROWS``, or None if Spark's default suffices.

    The result is a multiple of the shuffle partition count. Each wide row counts as ``weight`` rows. Triggers a count
    unless ``table_rows`` is provided or the input files are too small to exceed the limit.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Adaptive query execution coalesces partitions by compressed size, down to one per core.
    row_threshold = TASK_ROWS * min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    if weight * _estimated_bytes(df) < row_threshold * BYTES_PER_ROW:
        return None
    row_count = weight * (table_rows or df.count())
    return (
        shuffle_partitions * math.ceil(row_count / (shuffle_partitions * TASK_ROWS))
        if row_count > row_threshold
        else None
    )


def null_safe_isin(key: str, values: Collection) -> Column:
    """Test whether ``key`` is in ``values``, which may include None; never null. Literals allow predicate pushdown."""
    in_values = F.col(key).isin([value for value in values if value is not None])
    return F.isnull(key) | in_values if None in values else F.isnotnull(key) & in_values


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
