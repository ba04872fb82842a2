"""Test cell-based embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm.embedding_dedup import (
    CellSearchConfig,
    find_near_duplicate_vectors,
    nearest_cells,
    quantize,
    spherical_kmeans,
)
from tests.llm.corpora import collect_sorted, reference_connected_components, table

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(is_similar, False)
    roots = reference_connected_components(
        len(vectors), zip(*np.nonzero(np.triu(is_similar)))
    )
    return [
        (vec_id, is_similar[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def test_splits_oversized_cells_into_blocks_and_counts_each_pair_once(large_cluster):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 32))
    dense_cluster = base_vectors[0] + 0.3 * rng.normal(size=(300, 32))
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                dense_cluster,
                dense_cluster[:20],
                [base_vectors[1]] * 40,
                3 * base_vectors[:10],
            ]
        )
    )
    vectors_df = table(large_cluster, enumerate(vectors), SCHEMA)
    assert collect_sorted(
        find_near_duplicate_vectors(
            vectors_df, CellSearchConfig(max_block_vectors=128)
        ),
        "vec_id",
    ) == brute_force_dedup(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(4000, 64)))
    noise = rng.normal(size=(4000, 64))
    orthogonal = l2_normalize(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.where(np.arange(4000) < 3000, 0.9001, 0.8999)[:, None]
    vectors = np.concatenate(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    link_counts = [
        row.n_links
        for row in collect_sorted(
            find_near_duplicate_vectors(table(spark, enumerate(vectors), SCHEMA)),
            "vec_id",
        )
    ]
    assert np.mean(link_counts[:3000]) > 0.99
    assert not any(link_counts[3000:4000])


def test_compares_borderline_pairs_in_double_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(80, 80)))[0]
    cosines = 0.9 + np.resize([1e-12, -1e-12], 40)[:, None]
    vectors = np.concatenate(
        [basis[:40], cosines * basis[:40] + np.sqrt(1 - cosines**2) * basis[40:]]
    )
    actual = collect_sorted(
        find_near_duplicate_vectors(table(spark, enumerate(vectors), SCHEMA)), "vec_id"
    )
    assert [row.n_links for row in actual] == [1, 0] * 40


@pytest.mark.parametrize("width", [1, 3, 64, 1000])
def test_quantized_cosine_stays_within_combined_error_bounds(width):
    vectors = np.random.default_rng(4).standard_cauchy((300, width))
    codes, error_bounds = quantize(pa.array(vectors.tolist()))
    dequantized = l2_normalize(codes.values.reshape(-1, width).astype(float))
    assert (
        np.abs(
            dequantized @ dequantized.T
            - l2_normalize(vectors) @ l2_normalize(vectors).T
        )
        < error_bounds[:, None] + error_bounds
    ).all()


def test_handles_edge_case_vectors_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        valid_rows[-1],
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(
        spark,
        [(*row, "a", "b") for row in rows],
        f"{SCHEMA}, digest string, n_links string",
    )
    assert collect_sorted(find_near_duplicate_vectors(vectors_df), "vec_id") == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_spherical_kmeans_returns_unit_norm_cluster_centers():
    rng = np.random.default_rng(2)
    sample = l2_normalize(
        np.tile(np.eye(4, 16), (100, 1)) + 0.1 * rng.normal(size=(400, 16))
    )
    centroids = spherical_kmeans(sample, 4)
    assert centroids == pytest.approx(np.eye(4, 16), abs=0.04)
    assert np.linalg.norm(centroids, axis=1) == pytest.approx(1)
    assert nearest_cells(sample, centroids, 1)[:, 0].tolist() == [0, 1, 2, 3] * 100
