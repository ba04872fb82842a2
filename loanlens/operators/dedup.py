"""Deduplication to one row per key.

Each task reduces its duplicates of a hot key to one row before the shuffle, so a heavily duplicated key does not
cause skew.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.skew import (
    MAX_HOT_KEYS,
    find_hot_keys,
    null_safe_isin,
    estimate_sort_partitions,
)


def deduplicate(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep one whole row per key and add the key's row count as ``copies``. Null counts as a key value.

    The retained row is the first when sorted by the non-key columns in schema order, ascending with nulls last. This
    depends only on the values, so the result is deterministic across runs and partitionings.
    """
    return _deduplicate_by_aggregation(df, key_columns, df.columns, "count(*)")


def deduplicate_skewed(
    df: DataFrame, key_columns: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Like ``deduplicate``, but using ``num_partitions`` shuffle partitions, or the session default if unset.

    Only hot keys are pre-aggregated before the shuffle, so no task has to sort a whole input split. Hot key
    detection runs eagerly, so the source should be columnar.
    """
    if not num_partitions:
        return deduplicate(df, key_columns)
    counted = _deduplicate_hot_keys(
        df,
        key_columns,
        find_hot_keys(df, key_columns[0], MAX_HOT_KEYS + 1),
        MAX_HOT_KEYS,
    )
    return _deduplicate_by_aggregation(
        counted.repartition(num_partitions, *key_columns),
        key_columns,
        df.columns,
        "sum(copies)",
    )


def deduplicate_clustered(
    df: DataFrame, key_columns: Sequence[str], max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Like ``deduplicate`` for an (entity, period) key, with the output partitioned by entity and sorted by both.

    Downstream windows and joins by entity reuse this partitioning, so the table is shuffled once instead of twice.
    That shuffle would send all raw rows of a hot entity to one task, so hot entities are detected eagerly and
    deduplicated first. The source should be columnar. The partition count scales with the table size, since a task
    holds the sort buffers of all those windows and joins at once.
    """
    entity, period = key_columns
    hot_keys = find_hot_keys(df, entity, max_hot_keys + 1)
    counted = _deduplicate_hot_keys(df, key_columns, hot_keys, max_hot_keys)
    if num_partitions := estimate_sort_partitions(df, table_rows=hot_keys.table_rows):
        counted = counted.repartition(num_partitions, _quote_identifier(entity))

    # Both windows share one sort. The second is pruned from the plan if ``copies`` is unused.
    flagged = counted.selectExpr(
        *map(_quote_identifier, df.columns),
        _is_duplicate_expr(
            key_columns,
            [f"{column} NULLS LAST" for column in _non_key_columns(df, key_columns)],
        ),
        f"sum(copies) OVER (PARTITION BY {_quote_identifier(entity)} ORDER BY {_quote_identifier(period)} RANGE CURRENT ROW) AS copies",
    )
    return flagged.where("NOT is_repeat").drop("is_repeat")


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest whole row per key, ordered by ``version_columns``. A null version counts as the oldest."""
    sort_columns = [
        *map(_quote_identifier, version_columns),
        *_non_key_columns(df, [*key_columns, *version_columns]),
    ]
    latest = df.groupBy(*key_columns).agg(
        F.expr(f"max(struct({', '.join(sort_columns)})) AS chosen")
    )
    return latest.selectExpr(*_unpack_struct_exprs(df.columns, key_columns))


def get_latest_records_clustered(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_records`` for an (entity, period) key, partitioned by entity and sorted by both.

    There is no pre-aggregation, so each key must have few rows. Rows with the same key and version must be identical.
    """
    flagged = df.selectExpr(
        "*",
        _is_duplicate_expr(
            key_columns,
            [f"{_quote_identifier(column)} DESC" for column in version_columns],
        ),
    )
    return flagged.where("NOT is_repeat").drop("is_repeat")


def drop_redeliveries(records: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ID. Rows with the same ID must be identical. Spark keeps the IDs seen as state.

    On a stream, ``dropDuplicates`` shuffles every duplicate, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_column].unique(), batch[id_column]))

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        [id_column]
    )


def _deduplicate_by_aggregation(
    df: DataFrame, key_columns: Sequence[str], columns: Sequence[str], count_expr: str
) -> DataFrame:
    value_columns = [
        _quote_identifier(column) for column in columns if column not in key_columns
    ]
    nulls_last_fields = ", ".join(
        f"isnull({column}), {column}" for column in value_columns
    )
    aggregated = df.groupBy(*key_columns).agg(
        F.expr(f"min(struct({nulls_last_fields})) AS chosen"),
        F.expr(f"{count_expr} AS copies"),
    )
    return aggregated.selectExpr(*_unpack_struct_exprs(columns, key_columns), "copies")


def _deduplicate_hot_keys(
    df: DataFrame, key_columns: Sequence[str], hot_keys: Sequence, max_hot_keys: int
) -> DataFrame:
    """Add ``copies`` and deduplicate the rows whose first key column is hot, or all rows above ``max_hot_keys``."""
    if len(hot_keys) > max_hot_keys:
        return deduplicate(df, key_columns)
    counted = df.selectExpr("*", "1L AS copies")
    if not hot_keys:
        return counted
    is_hot = null_safe_isin(key_columns[0], hot_keys)
    return counted.where(~is_hot).unionByName(
        deduplicate(df.where(is_hot), key_columns)
    )


def _is_duplicate_expr(key_columns: Sequence[str], order_by: Sequence[str]) -> str:
    """Build SQL that flags all but the first row of each key. A window per entity is cheaper than one per key."""
    entity, period = map(_quote_identifier, key_columns)
    window = f"(PARTITION BY {entity} ORDER BY {', '.join([period, *order_by])})"
    return f"lag(true, 1, false) OVER {window} AND lag({period}) OVER {window} <=> {period} AS is_repeat"


def _non_key_columns(df: DataFrame, key_columns: Sequence[str]) -> list[str]:
    return [
        _quote_identifier(column) for column in df.columns if column not in key_columns
    ]


def _unpack_struct_exprs(
    columns: Sequence[str], key_columns: Sequence[str]
) -> list[str]:
    return [
        (
            _quote_identifier(column)
            if column in key_columns
            else f"chosen.{_quote_identifier(column)}"
        )
        for column in columns
    ]


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
