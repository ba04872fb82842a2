"""Deterministic train/test splits.

A row's split depends only on its own values. Unlike ``randomSplit``, the assignment is therefore stable across
repartitioning, executor loss and growth of the dataset.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN_PERCENT = 75
TRAIN, TEST, GAP = "train", "test", "gap"


def split_bucket(key_column: str, seed: int = SEED) -> Column:
    """Hash the seed and key into a bucket from 0 to 99, using MD5 so that other tools can reproduce it."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_column))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def with_holdout_split(
    df: DataFrame,
    key_column: str = "facility_id",
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_bucket`` and ``split`` (train or test). The split is not stratified."""
    split = F.when(F.col("split_bucket") < train_percent, TRAIN).otherwise(TEST)
    return df.withColumn("split_bucket", split_bucket(key_column, seed)).withColumn(
        "split", split
    )


def with_fold(
    df: DataFrame, num_folds: int, key_column: str = "borrower_id", seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Rows with the same key share a fold, so no borrower leaks across folds."""
    return df.withColumn("fold", split_bucket(key_column, seed) % num_folds)


def with_time_split(df: DataFrame, cutoff: date) -> DataFrame:
    """Add ``split``: train if the label was known by the cutoff, test for periods after the cutoff, otherwise gap."""
    split = (
        F.when(F.col("horizon_end") <= cutoff, TRAIN)
        .when(F.col("period_end_date") > cutoff, TEST)
        .otherwise(GAP)
    )
    return df.withColumn("split", split)


def describe_time_split(df: DataFrame) -> DataFrame:
    """Summarize the size, default count and date range of each split from ``with_time_split``."""
    return df.groupBy("split").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("facility_id").alias("facility_count"),
        F.sum("default_next3").alias("positives"),
        F.min("period_end_date").alias("first_period"),
        F.max("period_end_date").alias("last_period"),
        F.max("horizon_end").alias("last_horizon"),
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.where(F.col("split") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return df.where(F.col("split") == TEST)
