"""Exact substring deduplication: remove every repeated passage from a corpus, with a count-min sketch prefilter.

Documents are shuffled once into blocks of a few megabytes, and three passes reuse that shuffle:

1. Build a sketch of each block's windows. Sketches are merged per slice, so the merged sketch scales with the corpus
   and stays distributed. Each block receives the subset of its counters with a merged count of at least two.
2. Shuffle only the candidate windows (those the sketch estimates as repeated) and count them exactly by 128-bit
   fingerprint. Only the few false positives are sent back to the blocks, so a very common passage is not a hot key.
3. Remove the words covered by repeated windows from each block.

The sketch keys each window by its anchor (minimizer): the minimum hash of its half-window n-grams. Adjacent windows
share an anchor occurrence and count it once, which makes the sketch ten times smaller. Identical windows have their
anchor at the same offset, so each contributes a distinct occurrence and the sketch never underestimates.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.batches import compute_num_groups
from loanlens.llm.ragged import Ragged, as_lists, as_structs, find_sorted, run_offsets
from loanlens.llm.words import (
    Words,
    covered_word_mask,
    ngram_starts,
    mix64,
    rolling_hashes,
    sliding_reduce,
    split_words,
)

WINDOW_WORDS = 35
BLOCK_BYTES, BLOCKS_PER_TASK = 2 << 20, 128
# Per-row overhead in a block, excluding the text.
ROW_BYTES = 64
# Bytes of text per sketch slice. This fills about 10% of the slice's counters.
TEXT_BYTES_PER_SLICE = 12 << 20

ADDED_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: long, end: long>>",
}


@dataclass(frozen=True)
class CountMinShape:
    """The shape of a count-min sketch: ``slices`` tables of ``depth`` rows, with ``width`` counters in each row."""

    slices: int
    depth: int = 3
    width: int = 1 << 21

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's counter index in each row. All counters for a key are in the same slice."""
        first_row = mix64(keys) % self.slices * self.depth
        indices = [
            (first_row + row) * self.width + mix64(keys, row + 1) % self.width
            for row in range(self.depth)
        ]
        return np.stack(indices).astype(np.int64)

    @property
    def slice_size(self) -> int:
        return self.depth * self.width


class Windows:
    """Sliding word windows over a block of texts, each identified by the index of its first word in the block."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, size: int):
        self.size = size
        self.texts = Ragged.from_arrow(texts)
        self.words = split_words(self.texts)
        self.hashes = self.words.hashes()
        self.starts = ngram_starts(self.hashes, size).values
        anchor_words = max(size // 2, 1)
        self.choices = size - anchor_words + 1
        self.runs = rolling_hashes(self.hashes.values, anchor_words)
        self.anchors = sliding_reduce(self.runs, self.choices, np.minimum)[self.starts]

    def sketch(self, shape: CountMinShape) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sparse sketch: the sorted indices of its nonzero counters and their counts."""
        anchors_by_start = np.zeros(len(self.runs) + self.choices - 1, np.uint64)
        anchors_by_start[self.starts + self.choices - 1] = self.anchors
        is_anchor = self.runs == sliding_reduce(
            anchors_by_start, self.choices, np.maximum
        )
        return np.unique(shape.cells(self.runs[is_anchor]), return_counts=True)

    def estimated_repeated(
        self, shape: CountMinShape, repeated_cells: np.ndarray
    ) -> np.ndarray:
        """Return the windows whose counters are all in ``repeated_cells``, the sorted indices with a count >= 2."""
        bounds = run_offsets(self.anchors)
        is_repeated = [
            find_sorted(repeated_cells, row)[1]
            for row in shape.cells(self.anchors[bounds[:-1]])
        ]
        return self.starts[
            np.repeat(np.logical_and.reduce(is_repeated), np.diff(bounds))
        ]

    def fingerprints(self, starts: np.ndarray) -> list[np.ndarray]:
        """Return two independent 64-bit hashes of the words in each given window."""
        indices = np.flatnonzero(self.covered(starts))
        words = Words(
            self.words.data,
            self.words.starts[indices],
            self.words.ends[indices],
            np.array([0, len(indices)]),
        )
        positions = np.searchsorted(indices, starts)
        word_hashes = self.hashes.values[indices], words.hashes(seed=1).values
        return [
            rolling_hashes(hashes, self.size)[positions].view(np.int64)
            for hashes in word_hashes
        ]

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by the given windows."""
        return covered_word_mask(len(self.words.starts), starts, self.size)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    id_col: str = "doc_id",
    sketch: CountMinShape | None = None,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats within a
    document. Matching uses the original input, not the remaining text. Whitespace after a removed word is also removed;
    all other bytes are preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word index ranges).

    Returns one row per input row. Null text stays null and has zero words, text shorter than a window is unchanged,
    and long text is not truncated. Duplicate rows count as repeats. ``id_col`` is only used to spread duplicates across
    blocks and may be null. ``sketch`` is sized for the corpus by default; a smaller one is slower but gives the same
    result.
    """
    docs = docs.drop(*ADDED_COLUMNS)
    return _clean_documents(docs, window, text_col, id_col, sketch).select(
        *_original_columns(docs, text_col), *ADDED_COLUMNS
    )


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Like ``remove_repeated_spans``, but return only the input columns and drop rows emptied by deduplication."""
    cleaned_df = _clean_documents(docs, window, text_col, id_col, None)
    return cleaned_df.where("n_removed = 0 OR n_removed < n_words").select(
        _original_columns(docs, text_col)
    )


def _original_columns(docs: DataFrame, text_col: str) -> list[Column]:
    return [
        (F.col("text") if name == text_col else F.col("others")[name]).alias(name)
        for name in docs.columns
    ]


def _clean_documents(
    docs: DataFrame,
    window: int,
    text_col: str,
    id_col: str,
    sketch: CountMinShape | None,
) -> DataFrame:
    """Return the cleaned ``text``, the remaining input columns in an ``others`` struct, and ``ADDED_COLUMNS``."""
    if window < 1:
        raise ValueError("a window must hold at least one word")
    text = F.col(text_col).cast("string")
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    shape = sketch or CountMinShape(
        compute_num_groups(docs, total_bytes, TEXT_BYTES_PER_SLICE)
    )

    # Assign blocks to tasks round-robin. With so few blocks, hash partitioning would cause 3x skew on some tasks.
    n_tasks = compute_num_groups(docs, total_bytes, BLOCK_BYTES * BLOCKS_PER_TASK)
    block_id = F.pmod(
        F.xxhash64(id_col, text), n_tasks * (total_bytes // (n_tasks * BLOCK_BYTES) + 1)
    ).cast("int")
    other_cols = F.struct("*").withField(f"`{text_col}`", F.lit(0))

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_tasks, "block")

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).groupBy("block")

    blocks_df = repartition_by_block(
        docs.select(
            block_id.alias("block"), text.alias("text"), other_cols.alias("others")
        )
    )
    sketches_df = group_by_block(blocks_df).applyInArrow(
        lambda rows: _sketch_block(window, shape, rows),
        "slice long, block int, cells array<int>, counts array<byte>",
    )
    by_slice = sketches_df.groupBy("slice")
    repeated_cells_df = repartition_by_block(
        by_slice.applyInArrow(
            lambda rows: _merge_slice(shape, rows), "block int, busy array<long>"
        )
    )
    false_positives_df = (
        group_by_block(blocks_df)
        .cogroup(group_by_block(repeated_cells_df))
        .applyInArrow(
            partial(_hash_candidate_windows, window, shape),
            "high long, low long, block int",
        )
        .groupBy("high", "low")
        .agg(F.count("*").alias("occurrences"), F.min("block").alias("block"))
        .where("occurrences = 1")
        .drop("occurrences")
    )
    added_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in ADDED_COLUMNS.items())
    )
    return (
        group_by_block(blocks_df)
        .cogroup(
            group_by_block(
                repartition_by_block(
                    repeated_cells_df.unionByName(
                        false_positives_df, allowMissingColumns=True
                    )
                )
            )
        )
        .applyInArrow(
            partial(_clean_block, window, shape),
            StructType([*blocks_df.drop("block").schema, *added_schema]),
        )
    )


def _sketch_block(window: int, shape: CountMinShape, rows: pa.Table) -> pa.Table:
    cells, counts = Windows(rows["text"], window).sketch(shape)
    slice_ids, local_cells = np.divmod(cells, shape.slice_size)
    bounds = run_offsets(slice_ids)
    return pa.table(
        {
            "slice": slice_ids[bounds[:-1]],
            "block": pa.repeat(rows["block"][0], len(bounds) - 1),
            "cells": Ragged(local_cells.astype(np.int32), bounds).to_lists(),
            "counts": Ragged(np.minimum(counts, 2).astype(np.int8), bounds).to_lists(),
        }
    )


def _merge_slice(shape: CountMinShape, sketches: pa.Table) -> pa.Table:
    cells = Ragged.from_arrow(sketches["cells"])
    merged_counts = np.bincount(
        cells.values, Ragged.from_arrow(sketches["counts"]).values
    )
    repeated = cells.where(merged_counts[cells.values] >= 2)
    global_cells = repeated.with_values(
        repeated.values.astype(np.int64)
        + sketches["slice"][0].as_py() * shape.slice_size
    )
    return pa.table(
        {"block": sketches["block"], "busy": global_cells.to_lists()}
    ).filter(repeated.lengths > 0)


def _find_candidate_windows(
    windows: Windows, shape: CountMinShape, findings: pa.Table
) -> np.ndarray:
    return windows.estimated_repeated(
        shape, np.sort(Ragged.from_arrow(findings["busy"]).values)
    )


def _hash_candidate_windows(
    window: int, shape: CountMinShape, rows: pa.Table, findings: pa.Table
) -> pa.Table:
    windows = Windows(rows["text"], window)
    high, low = windows.fingerprints(_find_candidate_windows(windows, shape, findings))
    return pa.table(
        {"high": high, "low": low, "block": pa.repeat(rows["block"][0], len(high))}
    )


def _clean_block(
    window: int, shape: CountMinShape, rows: pa.Table, findings: pa.Table
) -> pa.Table:
    windows = Windows(rows["text"], window)
    candidates = _find_candidate_windows(windows, shape, findings)
    high, low = windows.fingerprints(candidates)
    false_positives = findings.select(["high", "low"]).drop_null()
    is_unique = np.isin(high, false_positives["high"].to_numpy()) & np.isin(
        low, false_positives["low"].to_numpy()
    )
    is_removed = Ragged(windows.covered(candidates[~is_unique]), windows.words.offsets)

    row_indices, starts, ends = _find_true_runs(is_removed)
    texts = pc.if_else(
        pc.is_valid(rows["text"]),
        _remove_word_spans(windows, row_indices, starts, ends),
        None,
    )
    spans = as_structs(
        start=starts - is_removed.offsets[row_indices],
        end=ends - is_removed.offsets[row_indices],
    )
    return pa.table(
        {
            "text": texts.cast(rows["text"].type),
            "others": rows["others"],
            "n_words": is_removed.lengths,
            "n_removed": is_removed.reduce(np.add),
            "removed_spans": as_lists(
                spans, np.searchsorted(row_indices, np.arange(len(rows) + 1))
            ),
        }
    )


def _find_true_runs(mask: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each run of true values. Runs do not cross row boundaries."""
    bounds = np.union1d(run_offsets(mask.values), mask.offsets)
    is_true_run = mask.values[bounds[:-1]]
    starts = bounds[:-1][is_true_run]
    return (
        np.searchsorted(mask.offsets, starts, "right") - 1,
        starts,
        bounds[1:][is_true_run],
    )


def _remove_word_spans(
    windows: Windows, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    texts = windows.texts
    word_starts = np.append(windows.words.starts, len(windows.texts.values))
    byte_ranges = np.stack(
        [
            word_starts[starts],
            np.minimum(word_starts[ends], texts.offsets[row_indices + 1]),
        ],
        axis=1,
    )
    segment_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = np.bincount(row_indices, segment_lengths[1::2], len(texts)).astype(
        np.int64
    )
    return Ragged.from_lengths(
        texts.values[keep_mask], texts.lengths - removed_bytes
    ).to_texts()
