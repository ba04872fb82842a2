"""Batch word tokenization and 64-bit hashing of words and n-grams."""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from loanlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB

LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(1, 9)], np.uint64
)
# Unicode has letters and digits only in its first four planes.
LETTER_PLANES_END = 0x40000


@dataclass(frozen=True)
class Words:
    """Tokenized texts as byte ranges of ``data``. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, seed: int = 0) -> Ragged:
        """Hash each word. Different seeds give independent hashes."""
        return Ragged(
            hash_spans(self.data, self.starts, self.ends - self.starts, seed),
            self.offsets,
        )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: Ragged) -> Words:
    """Split each text on ASCII whitespace."""
    data = texts.values
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_indices = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(data, starts, last_indices + 1, np.searchsorted(starts, texts.offsets))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return texts.with_values(
        texts.values + is_upper.view(np.uint8) * (ord("a") - ord("A"))
    )


def normalize_characters(texts: pa.Array, categories: str) -> Ragged:
    """Convert valid texts to lowercase code points. Those outside the major Unicode ``categories`` become spaces."""
    strings = [text or "" for text in texts.to_pylist()]
    return Ragged.from_lengths(
        _build_normalization_table(categories)[code_points("".join(strings))],
        [len(text) for text in strings],
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize valid texts into lowercase words made of letters, marks and digits."""
    characters = normalize_characters(texts, "LMN")
    return split_words(
        Ragged.from_arrow(
            pa.array([str(row.data, "utf-32-le") for row in characters], pa.string())
        )
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= np.uint64(FIRST_MULTIPLIER)
    mixed ^= mixed >> 27
    mixed *= np.uint64(SECOND_MULTIPLIER)
    mixed ^= mixed >> 31
    return mixed


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each non-empty byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8) - 1], seed
    )

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    offsets = lengths_to_offsets(counts)
    chunk_indices = concat_ranges(1, counts)
    chunks = uint64_view[np.repeat(starts[long_spans], counts) + 8 * chunk_indices]
    chunks[offsets[1:] - 1] &= LEADING_BYTE_MASKS[(lengths[long_spans] - 1) & 7]
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks ^ mix64(chunk_indices, seed)), offsets[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The last step may combine overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * np.uint64(GOLDEN) + right)
    )


def ngram_starts(words: Ragged, width: int) -> Ragged:
    """Return the start positions in ``words.values`` of each text's n-grams of ``width`` words."""
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged.from_lengths(concat_ranges(words.offsets[:-1], counts), counts)


def covered_word_mask(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by the n-grams of ``width`` words that begin at ``starts``."""
    is_start = np.zeros(n_words + width - 1, bool)
    is_start[starts + width - 1] = True
    return sliding_reduce(is_start, width, np.logical_or)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's shingles of ``width`` words. A shorter text yields one shingle, and an empty text none."""
    lengths = words.lengths
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = Ragged.from_lengths(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        lengths + padding,
    )
    starts = ngram_starts(padded, width)
    return starts.with_values(rolling_hashes(padded.values, width)[starts.values])


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    allowed_codes = [
        code
        for code in range(LETTER_PLANES_END)
        if unicodedata.category(chr(code))[0] in categories
    ]
    table[allowed_codes] = [ord(chr(code).lower()[0]) for code in allowed_codes]
    return table
