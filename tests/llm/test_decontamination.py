"""Test that injected benchmark items are detected at any offset and that shared vocabulary alone is not flagged."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm import decontamination, wand
from loanlens.llm.decontamination import drop_leaks, find_leaks, flag_leaks, split_items
from loanlens.llm.queries import benchmark_leaks, read_table
from loanlens.llm.ragged import Ragged
from loanlens.llm.words import split_normalized_words, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted,
    make_documents,
    table,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_entries", [1, 8, 200])
@pytest.mark.parametrize("threshold", [0.25, 0.5, 0.875])
def test_block_max_wand_matches_exhaustive_scoring(
    monkeypatch, block_entries, threshold
):
    monkeypatch.setattr(wand, "CURSORS_AT_ONCE", 2000)
    monkeypatch.setattr(wand, "COMMON_TERMS", 10)
    rng = np.random.default_rng(0)
    weights = (
        rng.integers(1, 32, (90, 150))
        / 128
        * (rng.random((90, 150)) < 2 / np.arange(2, 152))
    )
    query_term_mask = rng.random((60, 160)) < rng.random((60, 1))
    entries, terms = np.nonzero(weights)
    index = wand.BlockMaxIndex(
        mix64(terms), entries, weights[entries, terms], block_entries
    )

    queries = Ragged.from_lists(
        [index.look_up(mix64(np.flatnonzero(row)))[1] for row in query_term_mask],
        np.int32,
    )
    scores = query_term_mask[:, :150] @ weights.T
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    assert expected and sorted(zip(*index.search(queries, threshold))) == expected


@pytest.mark.parametrize(
    "index_words", [1_000_000, 1_200], ids=["one index", "several"]
)
def test_detects_injected_items_without_false_positives(large_cluster, index_words):
    text_gen = TextGenerator(6)
    items = [
        (item_id, text_gen.text(12 + item_id % 40), text_gen.text(3 + item_id % 5))
        for item_id in range(80)
    ]
    items += [
        (80, text_gen.text(500), text_gen.text(4)),
        (81, text_gen.text(20), None),
        (82, None, None),
        (83, "yes", "no"),
    ]
    item_texts = [f"{question}? {answer}." for _, question, answer in items]
    contaminated = [
        (39, f"{text_gen.text(offset)} {item_texts[39]} {text_gen.text(offset % 7)}")
        for offset in range(0, 200, 9)
    ]
    contaminated += [
        (1, item_texts[1]),
        (2, f"{text_gen.text(40_000)} {item_texts[2].upper().replace(' ', ',  ')}"),
        (
            30,
            f"{text_gen.text(90)} {text_gen.edited(item_texts[30], 3)} {text_gen.text(90)}",
        ),
        (31, f"{text_gen.text(50)} {items[31][1]}"),
        (80, f"{text_gen.text(33)} {item_texts[80]}"),
        (81, f"{items[81][1]} {text_gen.text(10)}"),
    ]
    reversed_text = " ".join(reversed(item_texts[35].split()))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        reversed_text,
        "yes no",
        items[4][2],
        *[text_gen.text(400) for _ in range(100)],
    ]

    docs_df = make_documents(
        large_cluster, [*(text for _, text in contaminated), *clean_texts]
    )
    rows = collect_sorted(
        find_leaks(
            docs_df, table(large_cluster, items, ITEM_SCHEMA), index_words=index_words
        )
    )
    assert [row[:2] for row in rows] == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(contaminated)
    ]
    overlaps = {row.item_id: (row.question_overlap, row.answer_overlap) for row in rows}
    assert (overlaps[39], overlaps[80], overlaps[31], overlaps[81]) == (
        (1, 1),
        (1, 1),
        (1, 0),
        (1, None),
    )
    assert 0.6 < overlaps[30][0] < 1
    assert all(row.score == 1 for row in rows if row.item_id == 39)


def test_detects_question_answer_or_long_ngram_despite_low_item_coverage(spark):
    text_gen = TextGenerator(11)
    question, answer = (
        [f"{prefix}{i}" for i in range(size)] for prefix, size in (("s", 8), ("l", 50))
    )
    items = [
        (0, " ".join(question), " ".join(answer)),
        (1, text_gen.text(300), text_gen.text(9)),
    ]
    excerpts = [
        question,
        items[1][2].split(),
        answer[20:33],
        question[-4:] + answer[:9],
        answer[20:32],
        question[:7],
    ]
    docs_df = make_documents(
        spark,
        [
            f"{text_gen.text(70)} {' '.join(excerpt)} {text_gen.text(70)}"
            for excerpt in excerpts
        ],
    )
    rows = collect_sorted(find_leaks(docs_df, table(spark, items, ITEM_SCHEMA)))
    assert [row[:2] for row in rows] == [(0, 0), (1, 1), (2, 0), (3, 0)]
    assert all(0 < row.score < 0.5 for row in rows)


def contains_benchmark_item(
    doc_words: list[str], question: list[str], answer: list[str]
) -> bool:
    padded = f" {' '.join(doc_words)} "

    def count_matched_words(part: list[str], ngram_size: int) -> int:
        starts = [
            start
            for start in range(len(part) - ngram_size + 1)
            if f" {' '.join(part[start:][:ngram_size])} " in padded
        ]
        return len({start + offset for start in starts for offset in range(ngram_size)})

    counts = [
        (count_matched_words(part, min(len(part), 3)), len(part))
        for part in (question, answer)
        if part
    ]
    n_matched = sum(count for count, size in counts if count / size >= 0.6)
    item_words = question + answer
    return len(item_words) >= 3 and (
        n_matched >= min(len(item_words), 8) or count_matched_words(item_words, 13) > 0
    )


@pytest.mark.parametrize("n_words", [12, 3000], ids=["repetitive", "varied"])
def test_find_leaks_matches_brute_force(spark, n_words):
    text_gen = TextGenerator(12, n_words=n_words)
    sizes = [0, 1, 2, 5, 8, 15, 90]
    items = [
        (text_gen.words(question_len), text_gen.words(answer_len))
        for question_len in sizes
        for answer_len in sizes
    ]
    texts = []
    for question, answer in items:
        item_words, start = question + answer, text_gen.random.randint(0, len(question))
        fragmented = [
            word
            for offset in range(0, len(item_words), 5)
            for word in item_words[offset : offset + 4] + ["0"] * 130
        ]
        texts += [
            question,
            answer,
            [*answer, "0", *question],
            item_words[start : start + 13],
            fragmented,
            text_gen.words(60),
        ]

    docs_df = make_documents(spark, map(" ".join, texts))
    items_df = table(
        spark,
        [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    expected = np.argwhere(
        [[contains_benchmark_item(text, *item) for item in items] for text in texts]
    ).tolist()
    rows = find_leaks(docs_df, items_df).collect()
    assert sorted([row.doc_id, row.item_id] for row in rows) == expected
    assert all(0 < row.score <= 1 for row in rows)


def test_score_is_matched_fraction_of_bm25_weight(spark):
    items_df = table(
        spark, [(0, "a b c d e f g h h", "z"), (1, "a b y", None)], ITEM_SCHEMA
    )
    length_norm = 1.2 * (0.25 + 0.75 * 10 / 6.5)
    common_weight = np.log(1.2) / (1 + length_norm)
    rare_weight = np.log(2) / (1 + length_norm)
    repeated_weight = np.log(2) * 2 / (2 + length_norm)
    (row,) = find_leaks(make_documents(spark, ["a b c d e f g h"]), items_df).collect()
    assert row.score == pytest.approx(
        1 - rare_weight / (2 * common_weight + 6 * rare_weight + repeated_weight),
        abs=1e-6,
    )


def test_bm25_retrieves_by_rare_terms_and_verification_filters_candidates(
    spark, monkeypatch
):
    indexes, build_index = [], decontamination._index
    monkeypatch.setattr(
        decontamination,
        "_index",
        lambda *args: indexes.append(build_index(*args)) or indexes[-1],
    )
    items = [
        (item_id, f"a b c d e f g x{item_id} y{item_id} z{item_id}", None)
        for item_id in range(20)
    ]
    texts = ["z7 x7", "a b c d e f g", "a b c d e f g x3"]
    leaks_df = find_leaks(
        make_documents(spark, texts), table(spark, items, ITEM_SCHEMA)
    )
    doc_indices, item_indices = decontamination._retrieve_candidates(
        indexes[0], split_normalized_words(pa.array(texts)).hashes()
    )
    assert list(
        zip(doc_indices, indexes[0].item_ids.take(item_indices).to_pylist())
    ) == [(0, 7), (2, 3)]
    assert [row[:2] for row in leaks_df.collect()] == [(2, 3)]


def test_handles_null_ids_duplicates_ties_and_column_collisions(spark):
    text = TextGenerator(7).text(30)
    items_df = table(
        spark, [(5, text, ""), (5, text, ""), (3, text, None)], ITEM_SCHEMA
    ).withColumn("words", F.lit(1))
    rows = [(None, text, "s"), (1, text, "s"), (1, text, "s"), (2, None, "s")]
    docs_df = table(spark, rows, "doc_id long, text string, score string")
    flagged = [row[:4] for row in collect_sorted(flag_leaks(docs_df, items_df))]
    assert flagged == [
        (None, False, 0, None),
        *[(1, True, 2, 3)] * 2,
        (2, False, 0, None),
    ]
    assert collect_sorted(drop_leaks(docs_df, items_df)) == [rows[0], rows[3]]


def test_empty_items_or_documents_yield_no_leaks(spark):
    assert (
        not flag_leaks(make_documents(spark, ["a b c"]), table(spark, [], ITEM_SCHEMA))
        .first()
        .contaminated
    )
    assert (
        flag_leaks(
            make_documents(spark, []), table(spark, [(1, "a b c", "d")], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_split_items_uses_last_of_multiple_sentences_as_answer(spark):
    texts = ["One. What is it? A cat. ", "Just 3.5 words.", "Sum:\n4", "", None]
    items_df = split_items(table(spark, enumerate(texts), "item_id long, text string"))
    assert [row[2:] for row in collect_sorted(items_df, "item_id")] == [
        ("One. What is it? ", "A cat. "),
        ("Just 3.5 words.", ""),
        ("Sum:\n", "4"),
        ("", ""),
        (None, None),
    ]


def test_benchmark_leaks_flags_contaminated_sample_documents(spark, medium_dir):
    items = [
        row.text.lower() for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = collect_sorted(read_table(spark, medium_dir, "documents"))
    expected = [
        any(item in text for item in items)
        for text in (row.text.lower() for row in docs)
    ]
    assert (
        any(expected)
        and [
            row.contaminated
            for row in collect_sorted(benchmark_leaks(spark, medium_dir))
        ]
        == expected
    )
