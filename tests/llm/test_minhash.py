"""The inverted-index join finds the same near-duplicate groups as an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import minhash
from loanlens.llm.minhash import drop_near_duplicates, find_near_duplicates
from loanlens.llm.signatures import SignatureIndex, MinHashConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted,
    make_documents,
    jaccard_components,
    shingle_set,
    table,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    generator = TextGenerator(4)
    base = generator.text(150)
    exact_duplicate = generator.text(100)
    boilerplate = generator.text(40)
    long_text = generator.text(20_000)
    edit_chain = [generator.text(120)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    distant_variants = [generator.edited(base, 7) for _ in range(15)]
    numbered_words = [f"w{i}" for i in range(104)]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *["One two", "one\n TWO", "two one", "É b", "é b"],
        *[generator.edited(base, edits % 9) for edits in range(150)],
        *distant_variants,
        *[generator.edited(text, 1) for text in distant_variants],
        *[exact_duplicate] * 60,
        *[f"{boilerplate} {generator.text(length)}" for length in range(1, 40)],
        *edit_chain,
        *[long_text, generator.edited(long_text, 300)],
        *[
            " ".join(numbered_words),
            " ".join(numbered_words[:79]),
            " ".join(numbered_words[26:]),
        ],
        *[generator.text(80) for _ in range(40)],
    ]
    generator.random.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("chunk_shingles", [200_000, 8_000], ids=["whole", "in chunks"])
def test_components_match_all_pairs_comparison(large_cluster, texts, chunk_shingles):
    rows = collect_sorted(
        find_near_duplicates(
            make_documents(large_cluster, texts), chunk_shingles=chunk_shingles
        )
    )
    roots = jaccard_components(texts)
    assert rows == [
        (doc_id, len(shingle_set(text)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_templated_pages_avoid_all_pairs_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    generator = TextGenerator(6)
    original_link_tiles = minhash._link_tiles
    tile_row_counts = []
    template = generator.text(90)
    texts = [f"{template} {generator.text(20 + i % 15)}" for i in range(600)]
    texts += [f"{text} {generator.text(5)}" for text in texts[:12]]

    def spy_link_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_link_tiles(tiles, *args)

    monkeypatch.setattr(minhash, "_link_tiles", spy_link_tiles)
    rows = collect_sorted(
        find_near_duplicates(make_documents(spark, texts), chunk_shingles=6_000)
    )
    assert (
        [row.component_id for row in rows]
        == jaccard_components(texts)
        == [*range(600), *range(12)]
    )
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 8 * len(texts)


def test_coordinates_collide_independently_with_jaccard_probability():
    config, collisions = MinHashConfig(), []
    for pair in range(400):
        words = [f"{pair}-{i}" for i in range(104)]
        full_terms, prefix_terms = config.terms(
            config.sets(pa.array([" ".join(words), " ".join(words[:79])]))
        )
        collisions.append((full_terms == prefix_terms).sum())
    assert np.mean(collisions) == pytest.approx(64 * 0.75, abs=0.6)
    assert np.var(collisions) == pytest.approx(64 * 0.75 * 0.25, rel=0.25)
    assert min(collisions) > config.min_collisions == 30


def test_prefix_filtering_finds_all_collisions():
    terms = np.random.default_rng(0).geometric(0.6, (80, 12)) * 12 + np.arange(12)
    index = SignatureIndex(terms, prefix_length=12 - 7 + 1)
    for row in range(1, 80):
        expected = np.flatnonzero((terms[:row] == terms[row]).sum(axis=1) >= 7)
        assert sorted(index.colliding(row, np.ones(row, bool), 7)) == list(expected)


def test_near_duplicate_group_emits_one_link_per_duplicate():
    generator = TextGenerator(5)
    base = generator.text(400)
    links = MinHashConfig().link(
        pa.table(
            {
                "node": np.arange(200),
                "text": [generator.edited(base, 2) for _ in range(200)],
            }
        )
    )
    assert links.to_pylist() == [{"node": node, "root": 0} for node in range(1, 200)]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "c d"),
        (3, "a b"),
        (3, "c d"),
        (4, "e"),
    ]
    docs = table(
        spark,
        [(*row, "x", 9) for row in rows],
        "doc_id long, text string, kept string, root long",
    )
    assert [
        (row.doc_id, row.component_id, row.kept)
        for row in collect_sorted(find_near_duplicates(docs))
    ] == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        (2, 1, False),
        *[(3, 1, False)] * 2,
        (4, 4, True),
    ]
    assert collect_sorted(drop_near_duplicates(docs)) == [
        (*row, "x", 9) for row in rows if row[0] not in (2, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_rejects_too_few_coordinates_for_low_threshold():
    with pytest.raises(ValueError, match="coordinates"):
        MinHashConfig(threshold=0.1, coordinates=16)
