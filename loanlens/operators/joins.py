"""Joins that handle data skew, where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.skew import find_hot_keys, null_safe_isin
from loanlens.workspace import Stage

# Salts hash to arbitrary partitions, so use several per partition to distribute a hot key evenly.
SALTS_PER_PARTITION = 4

# Maximum number of keys to inline in a filter, collect for bucket pruning, and broadcast, respectively.
MAX_LISTED_KEYS = 200
MAX_COLLECTED_KEYS = 100_000
MAX_BROADCAST_KEYS = 2_000_000


def left_join_salted(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
    tasks: int | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Compute ``children.join(parents, key, "left")``, salting hot keys to distribute their rows across all tasks.

    The salt is a hash of the ``spread_by`` columns, and only parent rows with hot keys are replicated. A null key can
    also be hot. Hot keys are detected eagerly from ``key_source``, which defaults to ``children`` but may be any
    cheaper table with roughly the same keys. Pass precomputed ``hot`` keys to skip that scan.
    ``tasks`` overrides the session's shuffle partition count.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, "left")

    if hot is None:
        hot = find_hot_keys(children if key_source is None else key_source, key)
    if not hot:
        return join(children, parents, [key])

    num_partitions = int(children.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        null_safe_isin(key, hot), SALTS_PER_PARTITION * num_partitions
    ).otherwise(1)
    left = children.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    )
    right = parents.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join(left, right, [key, "salt"]).drop("salt")


def build_key_filter(
    keys: DataFrame, key: str, at_most: int = MAX_LISTED_KEYS
) -> Column | None:
    """A filter for the values of ``key`` that occur in ``keys``, or None if they are too many to list.

    Unlike a join, constants reach a Parquet scan, which then skips most of a table that is sorted by the key.
    """
    key_values = [row[key] for row in keys.select(key).distinct().take(at_most + 1)]
    return null_safe_isin(key, set(key_values)) if len(key_values) <= at_most else None


class BatchKeys:
    """The distinct non-null ``key`` values in a batch, used to prune reads of a large table.

    The constructor reads the batch, which should be materialized or cached. Pass a ``keep`` that materializes the keys
    to avoid recomputing them from the batch on each use.
    """

    def __init__(self, batch: DataFrame, key: str, keep: Stage = lambda keys: keys):
        self._key = key
        self._keys = keep(batch.select(key).dropna().distinct())
        self._first = (
            self._keys.withColumn("key_hash", F.hash(key))
            .limit(MAX_COLLECTED_KEYS + 1)
            .toArrow()
        )
        self.count = (
            len(self._first)
            if len(self._first) <= MAX_COLLECTED_KEYS
            else self._keys.count()
        )

    def in_bucket(self, bucket: str, buckets: int) -> Column:
        """Return a predicate for the buckets (key hash modulo ``buckets``) that may contain any of the keys."""
        if self.count > MAX_COLLECTED_KEYS:
            return F.lit(True)
        return F.col(bucket).isin(
            sorted(set((self._first["key_hash"].to_numpy() % buckets).tolist()))
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these keys. This shuffles it only if there are too many keys to broadcast."""
        if self.count <= MAX_LISTED_KEYS:
            return df.where(
                null_safe_isin(self._key, self._first[self._key].to_pylist())
            )
        keys = (
            F.broadcast(self._keys) if self.count <= MAX_BROADCAST_KEYS else self._keys
        )
        return df.join(keys, self._key, "left_semi").select(df.columns)


def join_as_of(
    df: DataFrame,
    observations: DataFrame,
    key: str,
    row_date: str,
    observation_date: str,
) -> DataFrame:
    """Join each row to its key's latest observation on or before the row's date, with nulls if there is none.

    Both sides are unioned into one timeline per key and scanned once, which avoids a many-to-many join. Each side must
    have at most one row per key and date, so that the date range bounds the size of each window partition.
    """
    value_columns = [column for column in observations.columns if column != key]
    timeline = observations.selectExpr(
        key,
        f"{observation_date} AS as_of",
        "false AS is_row",
        f"struct({', '.join(value_columns)}) AS observed",
    ).unionByName(
        df.selectExpr("*", f"{row_date} AS as_of", "true AS is_row"),
        allowMissingColumns=True,
    )

    as_of_window = (
        Window.partitionBy(key)
        .orderBy("as_of", "is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "observed", F.last("observed", ignorenulls=True).over(as_of_window)
        )
        .where("is_row")
        .select(*df.columns, "observed.*")
    )
