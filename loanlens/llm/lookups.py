"""Join helpers for lookup tables (one row per key) that handle key skew and limit broadcast size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 10_000
MAX_BROADCAST_IDS = 1_000_000


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` with ``lookup``, which must have at most one narrow row per key.

    The ``HOT_KEYS`` most frequent keys use a broadcast join, so no shuffled key holds more than ``1 / HOT_KEYS`` of the
    rows. Pass ``sizes`` (the join key and a ``size`` column) to reuse precomputed row counts.
    ``df`` is read more than once and should be materialized. Its join keys must not be null.
    """
    sizes = df.groupBy(key).agg(F.count("*").alias("size")) if sizes is None else sizes
    hot_keys = F.broadcast(
        sizes.where("size > 1").orderBy(F.desc("size"), key).limit(HOT_KEYS).select(key)
    )
    hot_joined = df.join(hot_keys, key, "left_semi").join(
        F.broadcast(lookup.join(hot_keys, key, "left_semi")), key, how
    )
    return hot_joined.unionByName(
        df.join(hot_keys, key, "left_anti").join(lookup, key, how)
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, key: str, at_most: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Semi-join ``df`` ahead of an inner join, if the materialized ``lookup`` is small enough to broadcast."""
    return (
        df.join(F.broadcast(lookup.select(key)), key, "left_semi")
        if lookup.count() <= at_most
        else df
    )


def anti_join(
    df: DataFrame, excluded: DataFrame, key: str, at_most: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Drop rows whose key is in the materialized ``excluded``. Shuffles ``df`` only if ``excluded`` is large."""
    keys = excluded.select(key)
    keys = F.broadcast(keys) if excluded.count() <= at_most else keys
    return df.join(keys, df[key] == keys[key], "left_anti")
