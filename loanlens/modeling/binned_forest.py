"""Random forest training for datasets too large for Spark ML's trainer to keep in memory.

That trainer caches a bin per one-hot slot and a bootstrap count per tree, which takes hundreds of bytes per row.
Here each row stores one bin per predictor and a hash from which its bootstrap counts are derived. Each tree level is
one job: tasks compute class counts for every candidate split, and Spark sums them by tree.

The algorithm and model type match Spark ML: Poisson bootstrap, square-root feature sampling per node, Gini impurity,
and merging of sibling leaves with the same prediction. The random draws differ and are independent of partitioning.
"""

import json
import math
import pickle
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.workspace import (
    map_concurrently,
    add_package_to_worker_path,
    scratch_folder,
    write_text,
)

# Large enough to amortize per-node overhead, and small enough for good CPU cache locality.
BLOCK_ROWS = 1 << 18
# As in Spark ML, bin edges are computed from a sample of about this size. All rows are then counted in those bins.
EDGE_SAMPLE_ROWS = 10_000
# All nodes of a level are aggregated in one pass, and deeper trees have too many nodes for that.
MAX_DEPTH = 10
SUPPORTED_PARAMS = {"numTrees", "maxDepth", "maxBins", "seed"}

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class FeatureLayout(NamedTuple):
    """The predictors in order: one-hot widths of the categorical columns, then bin edges of the numeric columns."""

    widths: list[int]
    edges: list[np.ndarray]

    def is_category(self, column: int) -> bool:
        return column < len(self.widths)

    def bins(self, column: int) -> int:
        return 1 + (
            self.widths[column]
            if self.is_category(column)
            else len(self.edges[column - len(self.widths)])
        )


class BinnedBlock(NamedTuple):
    """A block of rows, stored as row hashes and one array of ``2 * bin + label`` per predictor."""

    hashes: np.ndarray
    cells: list[np.ndarray]


@dataclass
class Node:
    """Tree node. ``candidates`` maps columns to bins to evaluate. ``split`` sends its category or higher bins right."""

    counts: Sequence[float] = (0.0, 0.0)
    candidates: dict[int, Sequence[int]] = field(default_factory=dict)
    split: tuple[int, int] | None = None
    gain: float = -1.0
    children: Sequence["Node"] = ()

    @property
    def prediction(self) -> float:
        return float(self.counts[1] > self.counts[0])


def can_grow(classifier: Estimator) -> bool:
    """Return whether ``classifier`` is a random forest whose parameters ``fit_binned_forests`` supports."""
    if type(classifier) is not RandomForestClassifier:
        return False
    set_params = {param.name for param in classifier.params if classifier.isSet(param)}
    return (
        set_params <= SUPPORTED_PARAMS
        and classifier.getNumTrees() > 1
        and 0 < classifier.getMaxDepth() <= MAX_DEPTH
    )


def fit_binned_forests(
    forests: Mapping[str, RandomForestClassifier],
    df: DataFrame,
    row_count: int,
    key: Sequence[str],
    label: str,
    category_widths: Mapping[str, int],
    numeric_cols: Sequence[str],
) -> dict[str, RandomForestClassificationModel]:
    """Fit ``forests`` on ``df``, which should be materialized. Features are one-hot blocks, then finite numerics.

    ``category_widths`` maps each category index column to its one-hot width. An index equal to the width sets no slot.
    Forests that differ only in depth share their upper levels, so the deepest is trained and pruned to get the others.
    """
    hashed_df = df.select(
        F.xxhash64(*key).alias("row_hash"),
        F.col(label).cast("double"),
        *category_widths,
        *numeric_cols,
    )
    sampled_df = hashed_df.where(
        F.pmod("row_hash", F.lit(row_count)) < EDGE_SAMPLE_ROWS
    )
    sample = (
        sampled_df.orderBy("row_hash")
        .limit(EDGE_SAMPLE_ROWS)
        .select(*numeric_cols)
        .toArrow()
    )

    groups, models = {}, {}
    for name, forest in forests.items():
        groups.setdefault(
            (forest.getMaxBins(), forest.getNumTrees(), forest.getSeed()), {}
        )[name] = forest
    for (max_bins, *_), group in groups.items():
        layout = FeatureLayout(
            list(category_widths.values()),
            [_compute_bin_edges(values.to_numpy(), max_bins) for values in sample],
        )
        models |= zip(group, _fit_forest_group(list(group.values()), hashed_df, layout))
    return models


def _fit_forest_group(
    forests: Sequence[RandomForestClassifier],
    hashed_df: DataFrame,
    layout: FeatureLayout,
) -> list[RandomForestClassificationModel]:
    spark = hashed_df.sparkSession
    add_package_to_worker_path(spark)
    packed_df = hashed_df.mapInArrow(partial(_pack_blocks, layout), "block binary")
    blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        trees = _grow_trees(
            max(forests, key=RandomForestClassifier.getMaxDepth), blocks, layout
        )
    finally:
        blocks.unpersist()

    def build_pruned_model(
        forest: RandomForestClassifier,
    ) -> RandomForestClassificationModel:
        return _to_spark_model(
            spark,
            forest,
            [_merged(tree, forest.getMaxDepth()) for tree in trees],
            layout,
        )

    return map_concurrently(spark, build_pruned_model, forests)


def _compute_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, or only those nearest the quantiles if there are too many."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    quantiles = np.arange(1, max_bins) * len(sample) / max_bins
    return midpoints[
        np.unique(np.abs(counts.cumsum()[:-1, None] - quantiles).argmin(axis=0))
    ]


def _pack_blocks(
    layout: FeatureLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_block(chunks: list[list[np.ndarray]]) -> pa.RecordBatch:
        hashes, *cells = map(np.concatenate, zip(*chunks))
        return pa.record_batch({"block": [pickle.dumps(BinnedBlock(hashes, cells))]})

    chunks, buffered_rows = [], 0
    for batch in batches:
        hashes, labels, *values = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("every label must be 0 or 1")
        bins = [
            *values[: len(layout.widths)],
            *map(np.searchsorted, layout.edges, values[len(layout.widths) :]),
        ]
        cells = [
            (2 * bin_ids + labels).astype(np.min_scalar_type(2 * layout.bins(i)))
            for i, bin_ids in enumerate(bins)
        ]
        chunks.append([(hashes >> 32).astype(np.uint32), *cells])
        if (buffered_rows := buffered_rows + len(batch)) >= BLOCK_ROWS:
            yield serialize_block(chunks)
            chunks, buffered_rows = [], 0
    if chunks:
        yield serialize_block(chunks)


def _grow_trees(
    forest: RandomForestClassifier, blocks: RDD, layout: FeatureLayout
) -> list[Node]:
    sc = blocks.context
    rng = np.random.default_rng(forest.getSeed() % 2**64)
    slots = [
        (column, [category])
        for column, width in enumerate(layout.widths)
        for category in range(width)
    ]
    slots += [
        (column, range(len(edges)))
        for column, edges in enumerate(layout.edges, len(layout.widths))
    ]

    def sample_candidates(node: Node) -> Node:
        for slot in sorted(
            rng.choice(len(slots), math.ceil(math.sqrt(len(slots))), replace=False)
        ):
            column, bins = slots[slot]
            node.candidates.setdefault(column, []).extend(bins)
        return node

    trees = [sample_candidates(Node()) for _ in range(forest.getNumTrees())]
    multipliers = rng.integers(2**32, size=len(trees), dtype=np.uint32) | 1
    open_nodes = [[tree] for tree in trees]
    for levels_left in reversed(range(forest.getMaxDepth())):
        broadcast_trees = sc.broadcast(list(zip(trees, multipliers)))
        histograms = blocks.flatMap(
            partial(_compute_block_histograms, layout, broadcast_trees)
        )
        totals = histograms.reduceByKey(
            np.add, min(sc.defaultParallelism, len(trees))
        ).collectAsMap()
        broadcast_trees.destroy()
        for tree_id in sorted(totals):
            sizes = [
                1 + sum(map(len, node.candidates.values()))
                for node in open_nodes[tree_id]
            ]
            for node, counts in zip(
                open_nodes[tree_id], np.split(totals[tree_id], np.cumsum(sizes))
            ):
                _split_node(node, counts)
            children = [
                child for node in open_nodes[tree_id] for child in node.children
            ]
            open_nodes[tree_id] = [
                sample_candidates(child)
                for child in children
                if levels_left and all(child.counts)
            ]
    return trees


def _compute_block_histograms(
    layout: FeatureLayout, shared: Broadcast, block: BinnedBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield class counts per tree: for each open node, left to right, its totals, then each candidate's right side."""
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])
    poisson_table = np.searchsorted(
        poisson_cdf * 2**16, np.arange(2**16) + 0.5
    ).astype(np.uint8)
    sizes = [2 * layout.bins(column) for column in range(len(block.cells))]
    for tree_id, (tree, multiplier) in enumerate(shared.value):
        bootstrap_counts = poisson_table.take(block.hashes * multiplier >> 16)
        counts = []
        for node, rows in _iter_open_nodes(
            tree, np.flatnonzero(bootstrap_counts > 0), block, layout
        ):
            weights = bootstrap_counts.take(rows).astype(np.float64)
            right_counts = []
            for column, bins in node.candidates.items():
                hist = np.bincount(
                    block.cells[column].take(rows), weights, sizes[column]
                ).reshape(-1, 2)
                right_counts.append(
                    hist.take(bins, 0)
                    if layout.is_category(column)
                    else hist[:0:-1].cumsum(0)[::-1]
                )
            counts += [hist.sum(0, keepdims=True), *right_counts]
        if counts:
            yield tree_id, np.concatenate(counts, dtype=np.float64)


def _iter_open_nodes(
    node: Node, rows: np.ndarray, block: BinnedBlock, layout: FeatureLayout
) -> Iterator[tuple[Node, np.ndarray]]:
    if node.candidates:
        yield node, rows
    elif node.split:
        column, bin_id = node.split
        cells = block.cells[column].take(rows)
        goes_right = (
            cells | 1 == 2 * bin_id + 1
            if layout.is_category(column)
            else cells > 2 * bin_id + 1
        )
        for child, mask in zip(node.children, (~goes_right, goes_right)):
            if child.candidates or child.split:
                yield from _iter_open_nodes(
                    child, rows.take(mask.nonzero()[0]), block, layout
                )


def _split_node(node: Node, counts: np.ndarray) -> None:
    """Apply the best split to an open node and create its children, unless no split reduces impurity."""
    splits = [
        (column, bin_id) for column, bins in node.candidates.items() for bin_id in bins
    ]
    parent, right = counts[0], counts[1:]
    node.counts, node.candidates, left = parent.tolist(), {}, parent - right
    gains = (
        _weighted_gini(parent) - _weighted_gini(left) - _weighted_gini(right)
    ) / max(parent.sum(), 1)
    if gains.max(initial=0) > 0:
        best = gains.argmax()
        node.split, node.gain = splits[best], float(gains[best])
        node.children = Node(left[best].tolist()), Node(right[best].tolist())


def _weighted_gini(counts: np.ndarray) -> np.ndarray:
    return 2 * counts.prod(axis=-1) / np.maximum(counts.sum(axis=-1), 1)


def _merged(node: Node, depth: int) -> Node:
    children = [_merged(child, depth - 1) for child in node.children] if depth else []
    if (
        not any(child.split for child in children)
        and len({child.prediction for child in children}) < 2
    ):
        return Node(node.counts)
    return Node(node.counts, {}, node.split, node.gain, children)


def _serialize_subtree(
    node: Node, layout: FeatureLayout, node_id: int = 0
) -> list[dict]:
    """Serialize a node and its descendants in Spark ML's format. Row counts include bootstrap duplicates."""
    split = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
    left = []
    right = []
    if node.split:
        (column, bin_id), numeric_idx = node.split, node.split[0] - len(layout.widths)
        slot, threshold = (
            (bin_id, 0.5)
            if layout.is_category(column)
            else (numeric_idx, float(layout.edges[numeric_idx][bin_id]))
        )
        split |= {
            "featureIndex": sum(layout.widths[:column]) + slot,
            "leftCategoriesOrThreshold": [threshold],
        }
        left = _serialize_subtree(node.children[0], layout, node_id + 1)
        right = _serialize_subtree(node.children[1], layout, node_id + 1 + len(left))
    node_data = {
        "id": node_id,
        "prediction": node.prediction,
        "impurity": 2 * math.prod(node.counts) / max(sum(node.counts), 1) ** 2,
        "impurityStats": list(node.counts),
        "rawCount": int(sum(node.counts)),
        "gain": node.gain,
        "leftChild": left[0]["id"] if left else -1,
        "rightChild": right[0]["id"] if right else -1,
        "split": split,
    }
    return [node_data, *left, *right]


def _to_spark_model(
    spark: SparkSession,
    forest: RandomForestClassifier,
    trees: list[Node],
    layout: FeatureLayout,
) -> RandomForestClassificationModel:
    """Write the trees in Spark ML's format and load them back, the only way to import externally trained trees."""

    def build_metadata(model_type: str, param_names: set[str], **sizes: int) -> str:
        param_map = {
            name: forest.getOrDefault(name) for name in ("impurity", *param_names)
        }
        base_fields = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": forest.uid,
        }
        class_field = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        }
        return json.dumps(
            {
                **class_field,
                **base_fields,
                "paramMap": param_map,
                "defaultParamMap": {},
                **sizes,
            }
        )

    nodes = [
        {"treeID": i, "nodeData": node}
        for i, tree in enumerate(trees)
        for node in _serialize_subtree(tree, layout)
    ]
    tree_metadata = F.lit(
        build_metadata("DecisionTree", SUPPORTED_PARAMS - {"numTrees"})
    ).alias("metadata")
    trees_df = spark.range(len(trees), numPartitions=1).select(
        F.expr("int(id) AS treeID"), tree_metadata, F.expr("1D weights")
    )
    sizes = {
        "numFeatures": sum(layout.widths) + len(layout.edges),
        "numClasses": 2,
        "numTrees": len(trees),
    }
    with scratch_folder(spark, "forest") as folder:
        spark.createDataFrame(pa.Table.from_pylist(nodes), NODE_SCHEMA).write.parquet(
            f"{folder}/data"
        )
        trees_df.write.parquet(f"{folder}/treesMetadata")
        write_text(
            spark,
            f"{folder}/metadata/part-00000",
            build_metadata("RandomForest", SUPPORTED_PARAMS, **sizes),
        )
        return RandomForestClassificationModel.load(folder)
