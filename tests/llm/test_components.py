"""Test connected components and skew joins against reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanlens.llm import lookups
from loanlens.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from tests.llm.corpora import reference_connected_components, table


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_find_component_roots_matches_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_component_roots(
        30, left, right
    ).tolist() == reference_connected_components(30, edges)


def test_connected_components_handles_chain_and_star_across_buckets(large_cluster):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, leaf) for leaf in range(100, 250)],
        (260, 261),
        (261, 260),
        (270, 270),
    ]
    components_df = connected_components(
        table(large_cluster, [*edges, (None, 280)], EDGE_SCHEMA), links_per_task=100
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(300, edges))
        if node != root
    ]
    assert sorted(components_df.collect()) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(large_cluster, monkeypatch, how):
    monkeypatch.setattr(lookups, "HOT_KEYS", 2)
    skewed_df = table(
        large_cluster,
        enumerate([0] * 50 + [1] * 30 + [2] * 5 + [3, 4]),
        "n long, key long",
    )
    lookup_df = table(
        large_cluster,
        [(0, "a"), (2, "b"), (3, "c"), (9, "d")],
        "key long, value string",
    )
    joined_df = lookups.skew_join(skewed_df, lookup_df, "key", how)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("at_most, broadcasts", [(2, True), (1, False)])
def test_anti_join_broadcasts_keys_only_within_threshold(
    large_cluster, at_most, broadcasts
):
    df = table(
        large_cluster, [("a", 1), ("b", 2), ("c", None)], "value string, key long"
    )
    unmatched_df = lookups.anti_join(
        df, table(large_cluster, [(2,), (None,)], "key long"), "key", at_most
    )
    assert sorted(unmatched_df.collect()) == [("a", 1), ("c", None)]
    assert (
        "Broadcast" in unmatched_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcasts
