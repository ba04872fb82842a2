"""Batched threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks aligned on the same entry ID ranges. A query skips a range if the sum of its terms'
block maxima is below the threshold. In the remaining ranges, cursors pivot on those maxima so that only entries that
can still reach the threshold are scored. The result is identical to exhaustive scoring.
"""

from collections.abc import Iterator

import numpy as np

from loanlens.llm.ragged import (
    Ragged,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_row_batches,
)

BLOCK_ENTRIES = 4
CURSORS_AT_ONCE = 1 << 18
COMMON_TERMS = 256
# Weights are summed as integers so that rounding can never push an upper bound below the score.
WEIGHT_UNIT = 1 << 24
TERM_FILTER_BITS = 22


class BlockMaxIndex:
    """Inverted index of (64-bit term, entry ID, weight) postings, with at most one posting per term and entry."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_ENTRIES,
    ):
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._sieve = np.zeros(1 << TERM_FILTER_BITS, bool)
        self._sieve[_term_filter_slots(self._terms)] = True

        self._block_entries = block_size
        self._n_ranges = np.int64(entries.max(initial=0)) // block_size + 1
        keys = term_ids * (self._n_ranges * block_size) + entries
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = entries[order]
        self._weights = np.ceil(weights[order] * WEIGHT_UNIT).astype(np.int64)

        self._block_offsets = run_offsets(self._keys // block_size)
        self._block_max = Ragged(self._weights, self._block_offsets).reduce(np.maximum)
        self._block_keys = self._keys[self._block_offsets[:-1]] // block_size
        block_terms, self._block_range = np.divmod(self._block_keys, self._n_ranges)
        self._term_offsets = run_offsets(block_terms)

        # Common terms have a block in most ranges, so store their maxima densely. All other terms map to row zero.
        self._blocks_to_walk = np.diff(self._term_offsets)
        common_ids = np.argsort(-self._blocks_to_walk)[:COMMON_TERMS]
        self._matrix_rows = np.zeros(len(self._terms), np.int64)
        self._matrix_rows[common_ids], self._blocks_to_walk[common_ids] = (
            np.arange(len(common_ids)) + 1,
            0,
        )
        self._common_maxima = np.zeros((len(common_ids) + 1, self._n_ranges))
        self._common_maxima[self._matrix_rows[block_terms], self._block_range] = (
            self._block_max
        )
        self._common_maxima[0] = 0

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term IDs of the ``terms`` found in the index."""
        candidates = np.flatnonzero(self._sieve[_term_filter_slots(terms)])
        term_ids, found = find_sorted(self._terms, terms[candidates])
        return candidates[found], term_ids[found].astype(np.int32)

    def search(
        self, queries: Ragged, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, entry and score of each pair reaching ``threshold``. Each query holds distinct term IDs."""
        min_score = max(int(threshold * WEIGHT_UNIT), 1)
        n_blocks = queries.with_values(self._blocks_to_walk[queries.values]).reduce(
            np.add
        )
        hits = [np.empty((3, 0), np.int64)]
        for start, end in iter_row_batches(
            lengths_to_offsets(n_blocks + self._n_ranges + COMMON_TERMS),
            CURSORS_AT_ONCE,
        ):
            for lanes, blocks in self._live_blocks(
                queries.between(start, end), min_score
            ):
                hits += self._pivot(lanes + start * self._n_ranges, blocks, min_score)
        lanes, entries, scores = np.concatenate(hits, axis=1)
        return lanes // self._n_ranges, entries, scores / WEIGHT_UNIT

    def _live_blocks(
        self, queries: Ragged, min_score: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lanes whose upper bound reaches ``min_score``, with their blocks. A lane is a (query, range) pair."""
        query_ids = queries.owners
        counts = self._blocks_to_walk[queries.values]
        has_common = np.zeros((len(queries), len(self._common_maxima)))
        has_common[query_ids, self._matrix_rows[queries.values]] = 1
        bounds = (has_common @ self._common_maxima).ravel()
        rare_blocks = concat_ranges(self._term_offsets[queries.values], counts)
        rare_lanes = (
            np.repeat(query_ids * self._n_ranges, counts)
            + self._block_range[rare_blocks]
        )
        is_candidate = (
            bounds + np.bincount(rare_lanes, self._block_max[rare_blocks], len(bounds))
            >= min_score
        )
        rare_blocks = rare_blocks[is_candidate[rare_lanes]]
        rare_lanes = rare_lanes[is_candidate[rare_lanes]]

        # Only common terms are looked up per lane, which keeps long queries with many hits cheap.
        common_terms = queries.where(counts == 0)
        candidates = np.flatnonzero(is_candidate)
        lane_queries = candidates // self._n_ranges
        for start, end in iter_row_batches(
            lengths_to_offsets(common_terms.lengths[lane_queries]), CURSORS_AT_ONCE
        ):
            terms = common_terms.take(lane_queries[start:end])
            lanes = candidates[start:end][terms.owners]
            blocks, found = find_sorted(
                self._block_keys, terms.values * self._n_ranges + lanes % self._n_ranges
            )
            in_batch = (rare_lanes >= candidates[start]) & (
                rare_lanes <= candidates[end - 1]
            )
            yield np.concatenate([lanes[found], rare_lanes[in_batch]]), np.concatenate(
                [blocks[found], rare_blocks[in_batch]]
            )

    def _pivot(
        self, lanes: np.ndarray, blocks: np.ndarray, min_score: int
    ) -> Iterator[np.ndarray]:
        cursors = self._block_offsets[blocks]
        while len(cursors):
            order = np.argsort(
                lanes * self._block_entries
                + self._entries[cursors] % self._block_entries
            )
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            lane_offsets = run_offsets(lanes)
            starts = lane_offsets[:-1]
            lengths = np.diff(lane_offsets)

            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            prefix_sums = lengths_to_offsets(self._block_max[blocks])
            no_pivot = self._n_ranges * self._block_entries
            meets_threshold = (
                prefix_sums[1:] - np.repeat(prefix_sums[starts], lengths) >= min_score
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, entries, no_pivot), starts
            )

            is_scored = entries[starts] == pivots
            scores = np.add.reduceat(
                self._weights[cursors] * (entries == np.repeat(pivots, lengths)), starts
            )
            yield np.stack([lanes[starts], pivots, scores])[
                :, is_scored & (scores >= min_score)
            ]

            targets = np.repeat(pivots + is_scored, lengths)
            lagging = np.flatnonzero((entries < targets) & (targets < no_pivot))
            cursors[lagging] = np.searchsorted(
                self._keys, self._keys[cursors[lagging]] + (targets - entries)[lagging]
            )
            is_active = (targets < no_pivot) & (
                cursors < self._block_offsets[blocks + 1]
            )
            lanes = lanes[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]


def _term_filter_slots(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.int64) & ((1 << TERM_FILTER_BITS) - 1)
