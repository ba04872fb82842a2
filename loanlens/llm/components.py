"""Connected components of an edge list, computed in memory within a task or distributed over a DataFrame."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.lookups import skew_join
from loanlens.workspace import stage, staging

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each of ``range(n_nodes)``, given the edges ``(left[i], right[i])``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node, where ``root`` is the smallest id in its component.

    ``links`` is an undirected edge list with the same two columns. Each iteration contracts the edges within buckets of
    bounded size, then points every edge at its root's parent, following Kiveris et al. (2014). Edges are bucketed by
    their larger endpoint, so the root of a huge component is not a hot key. Each iteration is staged to shared storage.
    """
    oriented = links.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    with staging(links.sparkSession) as materialize:
        links = materialize(oriented.where("node > root"))
        while True:
            n_buckets = max(math.ceil(links.count() / links_per_task), 1)
            by_bucket = links.withColumn(
                "bucket", F.pmod(F.xxhash64("node"), n_buckets)
            ).groupBy("bucket")
            contracted = by_bucket.applyInArrow(_contract_edges, EDGE_SCHEMA)
            if n_buckets == 1:
                return stage(contracted)
            contracted = materialize(contracted)
            parents = materialize(
                contracted.groupBy(F.col("node").alias("key")).agg(
                    F.min("root").alias("above")
                )
            )
            with_parents = materialize(
                skew_join(
                    contracted.withColumn("key", F.col("root")), parents, "key", "left"
                )
            )
            if (
                contracted.count() == parents.count()
                and with_parents.where("above IS NOT NULL").isEmpty()
            ):
                return stage(contracted)
            links = materialize(
                with_parents.select(
                    "node", F.coalesce("above", "root").alias("root")
                ).distinct()
            )


def with_components(df: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the smallest id in the row's component, and ``kept``, true if the row has that id."""
    component_id = F.coalesce("root", id_col)
    joined = df.join(components.withColumnRenamed("node", id_col), id_col, "left")
    return joined.select(
        *df.columns, component_id.alias("component_id"), F.isnull("root").alias("kept")
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    ids, indices = np.unique(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = ids[
        find_component_roots(len(ids), indices[: len(links)], indices[len(links) :])
    ]
    return pa.table({"node": ids, "root": roots}).filter(ids != roots)
