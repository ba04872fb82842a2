"""The batched text helpers match plain Python implementations on arbitrary text."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.batches import iter_batch_slices
from loanlens.llm.ragged import Ragged
from loanlens.llm.words import Words, split_normalized_words, hash_shingles, split_words
from tests.llm.corpora import reference_split_words

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x00\x1f", max_size=60) | st.text(max_size=40),
    max_size=8,
)


def to_word_lists(words: Words) -> list[list[str]]:
    all_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        all_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


def assert_hashes_one_to_one(hashes: np.ndarray, values: list) -> None:
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    words = split_words(Ragged.from_arrow(sliced))
    assert to_word_lists(words) == [reference_split_words(text) for text in texts]
    assert_hashes_one_to_one(
        words.hashes().values,
        [word for text in texts for word in reference_split_words(text)],
    )


@given(TEXTS, st.integers(1, 7))
@settings(deadline=None)
def test_shingles_map_one_to_one_to_hashes(texts, width):
    hashes = hash_shingles(
        split_words(Ragged.from_arrow(pa.array(texts, pa.string()))).hashes(), width
    )
    docs = [
        reference_split_words(text) for text in texts if reference_split_words(text)
    ]
    shingles = [
        tuple(words[start : start + width])
        for words in docs
        for start in range(max(len(words) - width + 1, 1))
    ]
    assert_hashes_one_to_one(hashes.values, shingles)


def test_long_words_differing_by_one_byte_or_order_have_distinct_hashes():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * length for length in range(1, 42)
    ]
    assert_hashes_one_to_one(
        split_words(Ragged.from_arrow(pa.array(words))).hashes().values, words
    )


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(["“Don’t” STOP—ÉTÉ 42!", None, "…"])
    assert to_word_lists(split_normalized_words(texts)) == [
        ["don", "t", "stop", "été", "42"],
        [],
        [],
    ]


@given(st.lists(st.lists(st.integers(0, 5), max_size=8), max_size=6))
def test_counts_distinct_values_per_row(rows):
    distinct, counts = Ragged.from_lists(rows, np.int64).counted()
    actual = [
        list(zip(row_values, row_counts))
        for row_values, row_counts in zip(distinct, distinct.with_values(counts))
    ]
    assert actual == [sorted(Counter(row).items()) for row in rows]


def test_batch_slices_cover_all_rows_and_end_after_oversized_row():
    texts = pa.array(["aaa", None, "bbb", "c" * 50, "", "d"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in iter_batch_slices(texts, 8)
    ] == [["aaa", None, "bbb", "c" * 50], ["", "d"]]
    assert not list(iter_batch_slices(texts[:0]))
