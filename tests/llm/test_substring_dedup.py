"""Substring deduplication removes the same passages as an exact count of all windows."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.queries import read_table, repeated_passages
from loanlens.llm.substring_dedup import (
    CountMinShape,
    Windows,
    deduplicate_substrings,
    remove_repeated_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted,
    make_documents,
    table,
    reference_deduplicate_passages,
    reference_split_words,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    generator = TextGenerator(1)
    passage = generator.text(60)
    min_length_passage = generator.text(35)
    short_passage = generator.text(34)
    return [
        *EDGE_CASE_TEXTS,
        *[
            f"{generator.text(20)}\n{passage}\t{generator.text(suffix_length)}"
            for suffix_length in range(40)
        ],
        *[f"u{i} {min_length_passage} v{i} {short_passage} w{i}" for i in range(2)],
        passage.upper(),
        passage.replace(" ", " \r\n"),
        " ".join(["echo"] * 36),
        " ".join(["alone"] * 35),
        f"{generator.text(30_000)} {passage}",
        *[generator.text(200) for _ in range(30)],
    ]


@pytest.mark.parametrize(
    "sketch",
    [None, CountMinShape(slices=2, depth=2, width=8)],
    ids=["sized", "saturated"],
)
def test_output_matches_reference_regardless_of_sketch_size(
    large_cluster, texts, sketch
):
    rows = collect_sorted(
        remove_repeated_spans(make_documents(large_cluster, texts), sketch=sketch)
    )
    assert [
        reference_split_words(row.text) for row in rows
    ] == reference_deduplicate_passages(texts, 35)
    for row, text in zip(rows, texts):
        removed_indices = {
            i for span in row.removed_spans for i in range(span.start, span.end)
        }
        assert (row.n_words, row.n_removed) == (
            len(reference_split_words(text)),
            len(removed_indices),
        )
        assert [
            word
            for i, word in enumerate(reference_split_words(text))
            if i not in removed_indices
        ] == reference_split_words(row.text)
        assert removed_indices or row.text == text


@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=30).map(" ".join), max_size=5),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=300)
def test_sketch_never_underestimates_window_counts(texts, window_size):
    windows = Windows(pa.array(texts, pa.string()), window_size)
    shape = CountMinShape(slices=3)
    cells, counts = windows.sketch(shape)
    words = " ".join(texts).split()
    windows_by_start = {
        start: tuple(words[start : start + window_size])
        for start in windows.starts.tolist()
    }
    occurrences = Counter(windows_by_start.values())
    for min_count in (2, 3):
        estimated = set(
            windows.estimated_repeated(shape, cells[counts >= min_count]).tolist()
        )
        assert estimated >= {
            start
            for start, window in windows_by_start.items()
            if occurrences[window] >= min_count
        }


def test_sketch_filters_out_nearly_all_unique_windows():
    windows = Windows(pa.array([TextGenerator(2).text(50_000)]), 35)
    shape = CountMinShape(slices=1, width=1 << 16)
    cells, counts = windows.sketch(shape)
    assert len(windows.estimated_repeated(shape, cells[counts >= 2])) < 0.005 * len(
        windows.starts
    )


def test_removing_word_drops_only_its_trailing_whitespace(spark):
    rows = collect_sorted(
        remove_repeated_spans(
            make_documents(spark, [" keep\n\na b  c\tthis ", "a b c", "end\na b c\n"]),
            window=3,
        )
    )
    assert [row.text for row in rows] == [" keep\n\nthis ", "", "end\n"]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    schema = "doc_id long, text string, block string, others int, n_words string, `a.b` array<int>"
    rows = [
        (None, "a b c d", "x", 1, "n", [1]),
        (7, "e f g", None, None, None, None),
        (8, None, "y", 2, "m", []),
    ]
    docs = table(spark, [*rows, rows[1]], schema)
    cleaned_df = remove_repeated_spans(docs, window=3)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "block",
        "others",
        "a.b",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert [row[:7] for row in collect_sorted(cleaned_df)] == [
        (None, "a b c d", "x", 1, [1], 4, 0),
        *[(7, "", None, None, None, 3, 3)] * 2,
        (8, None, "y", 2, [], 0, 0),
    ]
    assert collect_sorted(deduplicate_substrings(docs, window=3)) == [rows[0], rows[2]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_query_hashes_kept_words_and_scans_documents_once(spark, small_dir):
    expected_words = reference_deduplicate_passages(
        [row.text for row in collect_sorted(read_table(spark, small_dir, "documents"))],
        35,
    )
    result_df = repeated_passages(spark, small_dir)
    digests = [
        hashlib.sha256(" ".join(words).encode()).hexdigest() for words in expected_words
    ]
    assert [row.kept_sha256 for row in collect_sorted(result_df)] == digests
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .toString()
        .count("FileScan")
        == 1
    )
