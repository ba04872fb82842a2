"""Near-duplicate detection for embeddings, comparing vectors within spherical k-means cells.

Exact duplicates are collapsed first. Each distinct vector is assigned to several of its nearest cells, so that similar
pairs near a cell boundary are still compared, and a pair is counted only in the first cell its vectors share. Large
cells are split into blocks, and each task multiplies one pair of blocks (a tile). A task returns a link count and one
edge per vector rather than every matching pair.

Vectors are quantized to int8 for the shuffle and carry a bound on the quantization error of their direction. The error
in a cosine similarity is at most the sum of both bounds, which decides nearly every pair. Only pairs within that margin
of the threshold have their vectors shuffled again at full precision, so the links match double precision exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.components import (
    connected_components,
    find_component_roots,
    with_components,
)
from loanlens.llm.lookups import skew_join, prefilter_by_keys
from loanlens.llm.ragged import Ragged, as_structs, concat_ranges
from loanlens.workspace import Stage, stage, staging

# Maximum number of elements in one matrix of dot products.
PRODUCTS_PER_BATCH = 1 << 20
SAMPLE_PER_CELL, MIN_SAMPLE_PER_CELL = 32, 8
MIN_CELL_VECTORS = 256
KMEANS_ITERATIONS = 6
MAX_QUANTIZED_VALUE = 127
# Added to every error bound to cover floating-point rounding in the bound itself and in the dot products.
MIN_ERROR_BOUND = 1e-6

TILE_KEY = ["cell", "length", "low_block", "high_block"]
MATCH_SCHEMA = "digest struct<high: long, low: long>, node long, root long, n_links long, in_doubt boolean"


@dataclass(frozen=True)
class CellSearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    Each vector is assigned to ``cells_per_vector`` cells; higher values improve recall near ``threshold``. Centroids
    are fitted on a sample of at most ``max_sample_numbers`` scalar values, and total at most an eighth of that size.
    The target block size is twice the average cell size, capped at ``max_block_vectors``.
    """

    threshold: float = 0.9
    cells_per_vector: int = 6
    max_sample_numbers: int = 1 << 24
    max_block_vectors: int = 16_384

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie in (0, 1]")


def find_near_duplicate_vectors(
    df: DataFrame,
    config: CellSearchConfig = CellSearchConfig(),
    vector_col: str = "embedding",
    id_col: str = "vec_id",
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (smallest connected id) and ``kept``.

    Linked rows have a double-precision cosine similarity of at least the threshold. A row is never linked, and always
    kept, if its id is null or its vector is null, empty, all zeros or has a null or non-finite element. Vectors of
    different lengths are never linked. Rows with the same id have separate link counts but belong to one component.
    Other columns are ignored. This function runs eagerly and stages its result.
    """
    vector = F.col(vector_col)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    is_valid = F.isnotnull(id_col) & is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    hashed = df.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.when(is_valid, digest).alias("digest"),
        vector.alias("vector"),
    )
    with staging(df.sparkSession) as materialize:
        row_digests = materialize(hashed.drop("vector"))
        distinct_df = materialize(
            hashed.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("size"),
                F.first("vector").alias("vector"),
            )
        )
        near_matches = _find_edges(distinct_df, config, materialize)
        exact_matches = distinct_df.select(
            "digest", "node", "size", (F.col("size") - 1).alias("n_links")
        )
        digest_links = materialize(
            exact_matches.unionByName(
                near_matches.drop("root"), allowMissingColumns=True
            )
            .groupBy("digest")
            .agg(
                F.min("node").alias("root"),
                F.max("size").alias("size"),
                F.sum("n_links").alias("n_links"),
            )
            .where("n_links > 0")
        )
        row_links = materialize(
            skew_join(
                row_digests.where("digest IS NOT NULL"),
                digest_links,
                "digest",
                "left",
                sizes=digest_links,
            )
            .unionByName(row_digests.where("digest IS NULL"), allowMissingColumns=True)
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "root")
        )
        edges = near_matches.select("node", "root").union(
            row_links.select("vec_id", "root")
        )
        return stage(
            with_components(
                row_links.drop("root"), connected_components(edges), "vec_id"
            )
        )


def spherical_kmeans(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit unit centroids to unit vectors, initialized from the first rows. An empty cell keeps its centroid."""
    centroids = sample[:n_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def nearest_cells(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's top ``k`` centroids by cosine similarity, in no particular order."""
    k = min(k, len(centroids))
    nearest = np.empty((len(vectors), k), np.int32)
    for rows in _iter_row_slices(len(vectors), len(centroids)):
        nearest[rows] = np.argpartition(vectors[rows] @ centroids.T, -k, axis=1)[:, -k:]
    return nearest


def quantize(vectors: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each vector's int8 code and a bound on the distance between the original and quantized unit vectors."""

    def divide_rows(ragged: Ragged, divisors: np.ndarray) -> np.ndarray:
        return ragged.values / np.repeat(divisors, ragged.lengths)

    def norms(ragged: Ragged) -> np.ndarray:
        return np.sqrt(ragged.with_values(ragged.values**2).reduce(np.add))

    exact = _rescale_vectors(vectors)
    max_abs = exact.with_values(np.abs(exact.values)).reduce(np.maximum)
    quantized = exact.with_values(
        np.rint(MAX_QUANTIZED_VALUE * divide_rows(exact, max_abs))
    )
    errors = norms(
        exact.with_values(
            divide_rows(exact, norms(exact)) - divide_rows(quantized, norms(quantized))
        )
    )
    return quantized.with_values(quantized.values.astype(np.int8)), (
        errors + MIN_ERROR_BOUND
    ).astype(np.float32)


def _find_edges(
    distinct_df: DataFrame, config: CellSearchConfig, materialize: Stage
) -> DataFrame:
    """Return each vector's link count and smallest connected id for every tile in which it has links."""
    n_vectors, mean_dim = distinct_df.agg(F.count("*"), F.avg(F.size("vector"))).first()
    centroids = _fit_centroids(distinct_df, n_vectors, math.ceil(mean_dim or 1), config)
    centroids_bc = distinct_df.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("cells array<int>, code binary, slack float")
    def index_vectors(vectors: pa.Array) -> pa.Array:
        cells = nearest_cells(
            _to_unit_vectors(vectors, centroids_bc.value.shape[1]),
            centroids_bc.value,
            config.cells_per_vector,
        )
        cell_lists, (codes, error_bounds) = Ragged.from_lengths(
            cells.ravel(), [cells.shape[1]] * len(cells)
        ), quantize(vectors)
        return as_structs(
            cells=cell_lists.to_lists(), code=codes.to_binary(), slack=error_bounds
        )

    def match_tiles(tiles: DataFrame) -> DataFrame:
        schema = StructType(
            [
                *StructType.fromDDL(MATCH_SCHEMA),
                *tiles.select(*TILE_KEY, "block").schema,
            ]
        )
        return materialize(
            tiles.groupBy(TILE_KEY).applyInArrow(
                lambda tile: _match_tile(tile, config.threshold), schema
            )
        )

    indexed_df = materialize(
        distinct_df.withColumn("indexed", index_vectors("vector")).select(
            *distinct_df.columns, "indexed.*"
        )
    )
    mean_cell_size = max(
        n_vectors * config.cells_per_vector / len(centroids), MIN_CELL_VECTORS
    )
    matches = match_tiles(
        _assign_tiles(
            indexed_df.drop("vector"), min(2 * mean_cell_size, config.max_block_vectors)
        )
    )
    borderline = matches.where("in_doubt").select("digest", *TILE_KEY, "block")
    if not borderline.isEmpty():
        matches = matches.union(
            match_tiles(
                prefilter_by_keys(indexed_df, borderline, "digest").join(
                    borderline, "digest"
                )
            )
        )
    return matches.where("n_links > 0").select("digest", "node", "root", "n_links")


def _assign_tiles(indexed_df: DataFrame, block_size: float) -> DataFrame:
    """Replicate each vector once per block in each of its cells, so that every pair of blocks is compared."""
    assignments = indexed_df.withColumn("cell", F.explode("cells"))
    block_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    return (
        assignments.join(F.broadcast(block_counts), "cell")
        .withColumns(
            {"block": F.pmod("digest.high", "n_blocks"), "length": F.length("code")}
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("other", "n_blocks")
    )


def _fit_centroids(
    distinct_df: DataFrame, n_vectors: int, dim: int, config: CellSearchConfig
) -> np.ndarray:
    # Scaling the cell count with sqrt(n_vectors) balances the cost of cell assignment and within-cell comparison.
    target_cells = config.cells_per_vector * min(
        n_vectors / MIN_CELL_VECTORS, math.sqrt(n_vectors / 2)
    )
    sample_size = max(
        min(
            math.ceil(target_cells * SAMPLE_PER_CELL), config.max_sample_numbers // dim
        ),
        1,
    )
    sample = distinct_df.where(
        F.pmod("digest.low", F.lit(max(n_vectors, 1))) < sample_size
    )
    vectors = (
        sample.select("digest.high", "vector")
        .toArrow()
        .sort_by("high")["vector"][:sample_size]
    )
    if not len(vectors):
        return np.ones((1, dim), np.float32)
    n_cells = max(min(int(target_cells), len(vectors) // MIN_SAMPLE_PER_CELL), 1)
    return spherical_kmeans(_to_unit_vectors(vectors, dim), n_cells)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    ragged = Ragged.from_arrow(vectors)
    values = ragged.values.astype(np.float64)
    _, exponents = np.frexp(ragged.with_values(np.abs(values)).reduce(np.maximum))
    return ragged.with_values(
        np.ldexp(values, -np.repeat(exponents, ragged.lengths), out=values)
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return ``dim``-dimensional unit vectors for cell assignment. Short inputs are zero-padded; long ones wrap around."""
    unit_vectors = np.empty((len(vectors), dim), np.float32)
    for rows in _iter_row_slices(len(vectors), dim):
        scaled = _rescale_vectors(vectors[rows])
        flat_indices = scaled.owners * dim + concat_ranges(0, scaled.lengths) % dim
        resized = np.bincount(flat_indices, scaled.values, len(scaled) * dim).reshape(
            -1, dim
        )
        unit_vectors[rows] = resized / np.maximum(
            np.linalg.norm(resized, axis=1, keepdims=True), 1e-30
        )
    return unit_vectors


def _match_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Count the definite links from the quantized codes or, if the tile has full vectors, resolve borderline pairs."""
    tile = tile.sort_by("node")
    n_rows = len(tile)
    group_sizes = tile["size"].to_numpy()
    vectors = (
        _rescale_vectors(tile["vector"]).values.reshape(n_rows, -1)
        if "vector" in tile.column_names
        else None
    )

    n_links = np.zeros(n_rows, np.int64)
    roots = np.arange(n_rows)
    is_borderline = np.zeros(n_rows, bool)
    for left, right, is_match in _iter_candidate_pairs(tile, threshold):
        if vectors is None:
            is_borderline[left[~is_match]] = is_borderline[right[~is_match]] = True
        else:
            left, right = left[~is_match], right[~is_match]
            is_match = _cosine_similarities(vectors, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, group_sizes[right])
        np.add.at(n_links, right, group_sizes[left])
        roots = find_component_roots(n_rows, roots[left], roots[right])[roots]

    result_cols = {
        "root": tile["node"].take(roots),
        "n_links": n_links,
        "in_doubt": is_borderline,
    }
    passthrough_cols = {
        name: tile[name] for name in ("digest", "node", "block", *TILE_KEY)
    }
    return pa.table(result_cols | passthrough_cols).filter(
        (n_links > 0) | is_borderline
    )


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left rows, right rows, definite-match mask) for the pairs that may reach the threshold.

    Pairs that share an earlier cell are skipped. Dot products of codes are integers that float64 represents exactly,
    so a pair's result does not depend on the other rows in the tile.
    """
    n_rows = len(tile)
    blocks = tile["block"].to_numpy()
    error_bounds = tile["slack"].to_numpy().astype(np.float64)
    cell, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "low_block", "high_block")
    )
    codes = (
        Ragged.from_arrow(tile["code"])
        .values.view(np.int8)
        .reshape(n_rows, -1)
        .astype(np.float64)
    )
    norms = np.linalg.norm(codes, axis=1)
    cells = Ragged.from_arrow(tile["cells"]).values.reshape(n_rows, -1)
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    high_codes = codes[high_rows].T

    for batch_slice in _iter_row_slices(len(low_rows), len(high_rows)):
        rows = low_rows[batch_slice]
        cosines = codes[rows] @ high_codes / np.outer(norms[rows], norms[high_rows])
        is_close = cosines >= threshold - 2 * error_bounds.max()
        if low_block == high_block:
            is_close &= rows[:, None] < high_rows
        if not is_close.any():
            continue
        for shared_cell in np.intersect1d(
            cells[rows[is_close.any(axis=1)]], cells[high_rows[is_close.any(axis=0)]]
        ):
            if shared_cell < cell:
                is_in_cell = (cells == shared_cell).any(axis=1)
                is_close[np.ix_(is_in_cell[rows], is_in_cell[high_rows])] = False
        left, right = np.nonzero(is_close)
        excess = cosines[left, right] - threshold
        left = rows[left]
        right = high_rows[right]
        margin = error_bounds[left] + error_bounds[right]
        is_candidate = excess >= -margin
        yield left[is_candidate], right[is_candidate], (excess >= margin)[is_candidate]


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    (rows, row_idx), (columns, col_idx) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    left_vectors = vectors[rows]
    right_vectors = vectors[columns]
    norms = (
        np.linalg.norm(left_vectors, axis=1)[row_idx]
        * np.linalg.norm(right_vectors, axis=1)[col_idx]
    )
    return (left_vectors @ right_vectors.T)[row_idx, col_idx] / norms


def _iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    batch_size = max(PRODUCTS_PER_BATCH // max(n_columns, 1), 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
