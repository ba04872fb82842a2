"""Language identification using hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1/-1 values. A trigram is encoded by rotating each letter vector by its
position and multiplying the results (binding). A text's vector is the sum of its trigram vectors (bundling), and a
language prototype bundles the trigrams of all its training texts. Bundling is linear, so training only needs to shuffle
trigram counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.batches import add_columns, map_batch_slices, sanitize_utf8
from loanlens.llm.ragged import Ragged, as_structs
from loanlens.llm.words import SPACE, normalize_characters, mix64

UNDETERMINED = "und"
DEFAULT_DIMENSIONS = 2048
MAX_LANGUAGES = 5_000

NGRAM_SIZE = 3
CODE_POINT_BITS = 21
# A trigram's weight is the square root of its count, scaled by this factor and rounded.
# Integer weights make sums independent of the order of addition.
WEIGHT_STEPS = 4

TEXT_BATCH_SIZE = 256
NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Prototypes:
    """Language labels in alphabetical order, each with a unit-length prototype vector."""

    languages: list[str]
    vectors: np.ndarray


def trigram_weights(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct integer-packed trigrams and their weights. Runs of non-letters become one space."""
    letters = normalize_characters(texts, "L")
    pad_positions = np.repeat(letters.offsets, 2)[1:-1]
    padded = Ragged.from_lengths(
        np.insert(letters.values, pad_positions, SPACE), letters.lengths + 2
    )
    keep_mask = padded.values != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[padded.offsets[:-1]] = True
    collapsed = padded.where(keep_mask)

    codes = np.append(collapsed.values, [SPACE, SPACE]).astype(np.int64)
    packed = (codes[:-2] << CODE_POINT_BITS | codes[1:-1]) << CODE_POINT_BITS | codes[
        2:
    ]
    # After collapsing, consecutive spaces occur only at text boundaries.
    crosses_boundary = (codes[1:-1] == SPACE) & (
        (codes[:-2] == SPACE) | (codes[2:] == SPACE)
    )
    trigrams, counts = collapsed.with_values(packed).where(~crosses_boundary).counted()
    return trigrams, np.rint(WEIGHT_STEPS * np.sqrt(counts))


def trigram_sign_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram vector as sign bits (1 for negative), so that multiplication becomes XOR."""
    n_words = dimensions // 64
    packed_signs = np.zeros((len(trigrams), n_words), np.uint64)
    for position in range(NGRAM_SIZE):
        letters = (trigrams >> position * CODE_POINT_BITS) % (1 << CODE_POINT_BITS)
        packed_signs ^= mix64(
            letters[:, None] * n_words + np.roll(np.arange(n_words), position)
        )
    return np.unpackbits(packed_signs.view(np.uint8), axis=1)


def sum_trigram_vectors(
    row_ids: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute the weighted sum of trigram vectors for each row. Trigrams must be distinct within a row."""
    unique_trigrams, columns = np.unique(trigrams, return_inverse=True)
    order = np.argsort(
        (columns // NGRAM_BATCH_SIZE).astype(np.min_scalar_type(len(unique_trigrams))),
        kind="stable",
    )
    negative_sums = np.zeros(shape)
    for batch_idx, indices in enumerate(
        Ragged.from_lengths(order, np.bincount(columns // NGRAM_BATCH_SIZE))
    ):
        sign_bits = trigram_sign_bits(
            unique_trigrams[
                batch_idx * NGRAM_BATCH_SIZE : (batch_idx + 1) * NGRAM_BATCH_SIZE
            ],
            shape[1],
        )
        weight_matrix = np.zeros((shape[0], len(sign_bits)), weights.dtype)
        weight_matrix[row_ids[indices], columns[indices] % NGRAM_BATCH_SIZE] = weights[
            indices
        ]
        negative_sums += weight_matrix @ sign_bits.astype(weights.dtype)
    return np.bincount(row_ids, weights, shape[0])[:, None] - 2 * negative_sums


def fit_prototypes(
    docs: DataFrame,
    dimensions: int = DEFAULT_DIMENSIONS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Prototypes:
    """Fit language prototypes on the full text of every labelled row that contains at least one letter.

    Rows are not deduplicated. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct languages, which
    bounds the amount of data collected and broadcast.
    """
    if dimensions % 64 or dimensions < 64 * NGRAM_SIZE:
        raise ValueError(
            f"dimensions must be a multiple of 64, and at least {64 * NGRAM_SIZE}"
        )

    def sum_language_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch["lang"].dictionary_encode()
        shape = len(languages.dictionary), dimensions
        weights = np.rint(WEIGHT_STEPS * np.sqrt(batch["weight"].to_numpy()))
        vectors = sum_trigram_vectors(
            languages.indices.to_numpy(), batch["gram"].to_numpy(), weights, shape
        )
        vector_lists = Ragged.from_lengths(
            vectors.ravel().astype(np.int64), [dimensions] * len(vectors)
        ).to_lists()
        return pa.record_batch({"lang": languages.dictionary, "vector": vector_lists})

    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_utf8(text_col).alias("text"),
    ).dropna()
    partial_weights = map_batch_slices(
        labelled, _sum_trigram_weights, "lang string, gram long, weight long"
    )
    total_weights = partial_weights.groupBy("lang", "gram").agg(
        F.sum("weight").alias("weight")
    )
    prototype_table = (
        map_batch_slices(
            total_weights,
            sum_language_vectors,
            "lang string, vector array<long>",
            text_col="lang",
        )
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(prototype_table) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    vectors = Ragged.from_arrow(prototype_table["vector"]).values.reshape(
        -1, dimensions
    )
    return Prototypes(prototype_table["lang"].to_pylist(), _l2_normalize(vectors))


def identify_language(
    docs: DataFrame, prototypes: Prototypes, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language of the nearest prototype, and ``score``, the cosine similarity to it.

    Negative scores are clipped to zero and ties are broken alphabetically. Null texts and texts without letters get
    ``und`` with a score of zero, as do all texts if there are no prototypes. Each row is classified independently,
    using only its full text.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        languages = broadcast_prototypes.value.languages
        vectors = broadcast_prototypes.value.vectors
        predictions = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if languages else 0, TEXT_BATCH_SIZE):
            rows = slice(start, start + TEXT_BATCH_SIZE)
            trigrams, weights = trigram_weights(texts[rows])
            text_vectors = sum_trigram_vectors(
                trigrams.owners,
                trigrams.values,
                weights.astype(np.float32),
                (len(trigrams), vectors.shape[1]),
            )
            similarities = (_l2_normalize(text_vectors) @ vectors.T).round(12)
            predictions[rows] = np.where(
                trigrams.lengths > 0, similarities.argmax(axis=1), len(languages)
            )
            scores[rows] = similarities.max(axis=1).clip(0, 1)
        return as_structs(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(predictions),
            score=scores,
        )

    return add_columns(
        docs, sanitize_utf8(text_col), predict_batch, "lang_pred string, score double"
    )


def _sum_trigram_weights(docs: pa.RecordBatch) -> pa.RecordBatch:
    trigrams, weights = trigram_weights(docs["text"])
    languages = docs["lang"].dictionary_encode()
    columns = {
        "lang": languages.indices.to_numpy()[trigrams.owners],
        "gram": trigrams.values,
        "weight": weights.astype(int),
    }
    totals = (
        pa.table(columns)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("weight", "sum")])
    )
    lang_indices, trigrams, weights = (
        totals[name].combine_chunks() for name in ("lang", "gram", "weight_sum")
    )
    return pa.record_batch(
        {
            "lang": languages.dictionary.take(lang_indices),
            "gram": trigrams,
            "weight": weights,
        }
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
