"""MinHash signatures, and the inverted-index similarity join that runs within a single task."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from loanlens.llm.ragged import Ragged, find_sorted
from loanlens.llm.words import lower_ascii, mix64, hash_shingles, split_words

PRODUCTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    ``miss_chance`` bounds the false negative rate for pairs whose Jaccard similarity equals ``threshold``. The rate is
    far lower for more similar pairs. Increasing ``coordinates`` shuffles more data but leaves fewer pairs to verify.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], with enough coordinates to keep to the miss chance"
            )

    @cached_property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    @property
    def prefix_length(self) -> int:
        return self.coordinates - self.min_collisions + 1

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = split_words(lower_ascii(Ragged.from_arrow(texts)))
        return hash_shingles(words.hashes(), self.shingle_words).counted()[0]

    def terms(self, shingle_sets: Ragged) -> np.ndarray:
        """Return one signature row per non-empty set. Each term is a hash of a coordinate and its MinHash value."""
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = mix64(coordinates)[:, None] | 1
        row_starts = shingle_sets.offsets[:-1][shingle_sets.lengths > 0]
        batch_size = max(PRODUCTS_PER_BATCH // max(len(shingle_sets.values), 1), 1)
        min_hashes = [
            np.minimum.reduceat(
                multipliers[start : start + batch_size] * shingle_sets.values,
                row_starts,
                axis=1,
            )
            for start in range(0, self.coordinates, batch_size)
        ]
        return mix64(np.concatenate(min_hashes).T + mix64(coordinates, 1)).view(
            np.int64
        )

    def sign(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = self.sets(docs["text"])
        hash_sums = [
            shingle_sets.with_values(mix64(shingle_sets.values, seed)).reduce(np.add)
            for seed in (1, 2)
        ]
        terms = Ragged.from_lengths(
            self.terms(shingle_sets).ravel(),
            (shingle_sets.lengths > 0) * self.coordinates,
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": shingle_sets.lengths,
                "digest": Ragged.from_lengths(
                    np.stack(hash_sums, axis=1).ravel(), [2] * len(shingle_sets)
                ).to_binary(),
                "terms": terms.to_lists(),
            }
        )

    def link(self, docs: pa.Table) -> pa.Table:
        """Find near-duplicate edges within one task. Rows sharing a ``node`` are already connected and not compared."""
        shingle_sets = self.sets(docs["text"])
        nodes = docs["node"].to_numpy()
        non_empty = np.flatnonzero(shingle_sets.lengths)
        shingle_sets = shingle_sets.take(non_empty)
        nodes = nodes[non_empty]
        index = SignatureIndex(self.terms(shingle_sets), self.prefix_length)
        roots = nodes.copy()
        sizes = shingle_sets.lengths
        max_overlap = _count_shared_shingles(shingle_sets)
        for row in range(1, len(shingle_sets)):
            could_match = self._is_link(
                np.minimum(max_overlap[:row], max_overlap[row]),
                sizes[:row] + sizes[row],
            )
            eligible = could_match & (roots[:row] != roots[row])
            if not eligible.any():
                continue
            candidates = index.colliding(row, eligible, self.min_collisions)
            # Verify the most likely candidate first. If it matches, the rest of its component can be skipped.
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 8
                if len(
                    matched_roots := roots[
                        batch[
                            self._similar(shingle_sets[row], shingle_sets.take(batch))
                        ]
                    ]
                ):
                    matched_roots = np.append(matched_roots, roots[row])
                    roots[np.isin(roots, matched_roots)] = matched_roots.min()
                    candidates = candidates[roots[candidates] != roots[row]]
        nodes, first_indices = np.unique(nodes, return_index=True)
        return pa.table({"node": nodes, "root": roots[first_indices]}).filter(
            nodes != roots[first_indices]
        )

    def _similar(self, shingle_set: np.ndarray, candidate_sets: Ragged) -> np.ndarray:
        overlap = candidate_sets.with_values(
            find_sorted(shingle_set, candidate_sets.values)[1]
        ).reduce(np.add)
        return self._is_link(overlap, len(shingle_set) + candidate_sets.lengths)

    def _is_link(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * self._ratio.denominator
            >= (size_sums - overlap) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


class SignatureIndex:
    """An inverted index from each signature term to the rows that contain it."""

    def __init__(self, terms: np.ndarray, prefix_length: int):
        _, term_ids, term_counts = np.unique(
            terms.ravel(), return_inverse=True, return_counts=True
        )
        self._lists = Ragged.from_lengths(
            np.argsort(term_ids, kind="stable") // terms.shape[1], term_counts
        )
        self._terms = term_ids.reshape(terms.shape)
        rarest_first = np.argsort(term_counts[self._terms], axis=1)
        self._merged = rarest_first[:, :prefix_length]
        self._skipped = rarest_first[:, prefix_length:]

    def colliding(
        self, row: int, eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return eligible earlier rows that share at least ``min_collisions`` terms with ``row``, most collisions first.

        Only the row's shortest posting lists are merged. The remaining terms are checked only for the candidates found.
        """
        terms = self._terms[row]
        suffix_columns = self._skipped[row]
        postings = np.concatenate(
            [self._lists[term] for term in terms[self._merged[row]].tolist()]
        )
        collisions = np.bincount(postings)[:row]
        candidates = np.flatnonzero(eligible & (collisions > 0))
        collisions = collisions[candidates] + (
            self._terms[candidates][:, suffix_columns] == terms[suffix_columns]
        ).sum(axis=1)
        meets_threshold = collisions >= min_collisions
        return candidates[meets_threshold][
            np.argsort(-collisions[meets_threshold], kind="stable")
        ]


def _count_shared_shingles(shingle_sets: Ragged) -> np.ndarray:
    """Count each set's shingles that also occur in another set, an upper bound on its intersection with any other."""
    _, shingle_ids, doc_frequencies = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    return shingle_sets.with_values(doc_frequencies[shingle_ids] > 1).reduce(np.add)
