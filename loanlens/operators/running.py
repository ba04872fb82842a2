"""Running aggregates over groups of any size.

A standard window processes a whole group in one task. Here the rows are range-partitioned into ordered slices, so a
large group spans many slices. A window runs within each slice, and the contribution of earlier slices is joined in
from a table with one row per group and slice. Slice boundaries are sampled, so the sliced rows are checkpointed:
calling one of these functions evaluates its input eagerly.

Set ``small_groups`` if every group is known to fit in one task. The result is the same, but nothing is sampled or
checkpointed, and calls with the same groups and order share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanlens.workspace import checkpoint

SLICE_KEY = ["slice_no", "slice_group"]


def running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    amounts: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """For each amount column ``x``, add the inclusive cumulative sum ``running_x`` and the group total ``total_x``.

    ``order`` must be unique within each group, and the amounts must not be null.
    """
    if small_groups:
        frame_ends = {"running": 0, "total": Window.unboundedFollowing}
        windows = {
            prefix: _group_window(groups, order, frame_end)
            for prefix, frame_end in frame_ends.items()
        }
        sums = {
            f"{prefix}_{name}": F.sum(name).over(window)
            for prefix, window in windows.items()
            for name in amounts
        }
        return rows.withColumns(sums)
    sliced = _slice(rows, groups, order)
    preceding_slices = _cross_slice_window(-1)
    all_slices = _cross_slice_window(Window.unboundedFollowing)
    slice_totals = sliced.groupBy(SLICE_KEY).agg(
        *[F.sum(amount).alias(amount) for amount in amounts]
    )
    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    offsets = slice_totals.select(
        *SLICE_KEY,
        F.count("*").over(all_slices).alias("slices"),
        *[
            F.sum(amount).over(preceding_slices).alias(f"carried_{amount}")
            for amount in amounts
        ],
        *[
            F.sum(amount).over(all_slices).alias(f"total_{amount}")
            for amount in amounts
        ],
    ).where("slices > 1")
    running_window = _slice_window(order, 0)
    full_window = _slice_window(order, Window.unboundedFollowing)
    running = {
        name: F.coalesce(f"carried_{name}", F.lit(0)) + F.sum(name).over(running_window)
        for name in amounts
    }
    return _repartition_by_slice(
        sliced.join(F.broadcast(offsets), SLICE_KEY, "left")
    ).select(
        *rows.columns,
        *[running[amount].alias(f"running_{amount}") for amount in amounts],
        *[
            F.coalesce(f"total_{amount}", F.sum(amount).over(full_window)).alias(
                f"total_{amount}"
            )
            for amount in amounts
        ],
    )


def greatest_before(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
    small_groups: bool = False,
) -> DataFrame:
    """Add the column ``name``: the maximum ``value`` over the group's preceding rows, or null for its first row.

    ``order`` must be unique within each group.
    """
    if small_groups:
        return rows.withColumn(
            name, F.max(value).over(_group_window(groups, order, -1))
        )
    sliced = _slice(rows, groups, order)
    # A slice ends at its sampled boundary row. Only that row's group can continue into the next slice, so
    # one row per slice is broadcast.
    last_groups = sliced.groupBy("slice_no").agg(
        F.max(F.struct("slice_group", value.alias("greatest"))).alias("last")
    )
    preceding_max = last_groups.selectExpr("slice_no + 1 AS slice_no", "last.*").select(
        *SLICE_KEY, F.max("greatest").over(_cross_slice_window(0)).alias("carried")
    )
    return _repartition_by_slice(
        sliced.join(F.broadcast(preceding_max), SLICE_KEY, "left")
    ).select(
        *rows.columns,
        F.greatest("carried", F.max(value).over(_slice_window(order, -1))).alias(name),
    )


def _slice(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    # Wrap the group columns in a struct to make the join null-safe.
    group_key = F.struct(*groups) if groups else F.lit(0)
    partitioned = rows.repartitionByRange(*groups, *order)
    return checkpoint(
        partitioned.withColumns(
            {"slice_no": F.spark_partition_id(), "slice_group": group_key}
        )
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Assign each slice to its own partition. Hash partitioning would leave about a third of the tasks idle."""
    return sliced.repartitionById(
        int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")), "slice_no"
    )


def _cross_slice_window(frame_end: int) -> WindowSpec:
    return (
        Window.partitionBy("slice_group")
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _slice_window(order: Sequence[Column | str], frame_end: int) -> WindowSpec:
    return _group_window(SLICE_KEY, order, frame_end)


def _group_window(
    groups: Sequence[str], order: Sequence[Column | str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
