"""Score text toxicity with ordinal regression on hashed word and stem features.

Spark counts hashed features in a bounded sample of labelled documents and selects the markers: the features most
strongly associated with grades above zero. The regression is fitted on those features. Scoring requires no shuffle.

Log-scaled, length-normalized counts decay as a text gets longer, regardless of marker density. Long texts are therefore
also scored in overlapping windows that cover the full text, and take the maximum of the window and full-text scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.batches import add_columns, map_batch_slices, sanitize_utf8
from loanlens.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from loanlens.llm.ragged import Ragged, as_structs, concat_ranges, run_offsets
from loanlens.llm.words import split_normalized_words, hash_spans
from loanlens.workspace import staging

MAX_TRAINING_ROWS = 40_000
MAX_MARKERS = 2_000
FEATURE_BITS = 24
# Word prefixes of these byte lengths are added as features, so inflected forms can share a weight.
STEM_BYTES = (5, 7)

MIN_MARKER_DOCUMENTS = 2
MIN_LOG_RATIO = 1.0
# Added to the text length before normalizing counts, so a single word cannot dominate a very short text.
LENGTH_PRIOR = 100
LASSO, RIDGE = 0.1, 0.01
# A window is about the length of a typical document. Any passage up to half that length fits entirely in one window.
WINDOW_WORDS, WINDOW_STRIDE = 500, 250

SCORE_SCHEMA = "severity double, grade long, toxic_probability double, toxic boolean"


@dataclass(frozen=True)
class Markers:
    """Sorted feature hashes and the log ratio of their frequency in toxic versus harmless documents."""

    features: np.ndarray
    log_ratios: np.ndarray

    def measure(self, texts: pa.Array) -> SparseRows:
        """Return marker densities per text: weighted, log-scaled counts divided by the square root of text length."""
        positions, features, words = extract_hashed_features(texts)
        return self._measure_spans(
            positions, features, words.offsets[:-1], words.offsets[1:]
        )

    def measure_with_windows(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return the ``measure`` rows followed by one row per window of each long text, and each row's text index."""
        positions, features, words = extract_hashed_features(texts)
        text_starts = words.offsets[:-1]
        text_ends = words.offsets[1:]
        excess = words.lengths - WINDOW_WORDS
        n_windows = np.where(excess > 0, 1 - (-excess // WINDOW_STRIDE), 0)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        # Align the last window with the end of the text so all windows have the same length.
        starts = text_starts[text_indices] + np.minimum(
            WINDOW_STRIDE * concat_ranges(0, n_windows), excess[text_indices]
        )
        spans = self._measure_spans(
            positions,
            features,
            np.append(text_starts, starts),
            np.append(text_ends, starts + WINDOW_WORDS),
        )
        return spans, np.append(np.arange(len(texts)), text_indices)

    def _measure_spans(
        self,
        positions: np.ndarray,
        features: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> SparseRows:
        matches = np.flatnonzero(np.isin(features, self.features, kind="table"))
        matches = matches[np.argsort(positions[matches])]
        lower, upper = np.searchsorted(positions[matches], [starts, ends])
        span_markers = Ragged.from_lengths(
            features[matches[concat_ranges(lower, upper - lower)]], upper - lower
        )
        keys, counts = np.unique(
            span_markers.owners << FEATURE_BITS | span_markers.values,
            return_counts=True,
        )
        rows = keys >> FEATURE_BITS
        columns = np.searchsorted(self.features, keys % (1 << FEATURE_BITS))
        values = (
            (1 + np.log(counts))
            * self.log_ratios[columns]
            / np.sqrt((ends - starts)[rows] + LENGTH_PRIOR)
        )
        return SparseRows(rows, columns, values, (len(starts), len(self.features)))


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal regression, its markers and the severity of each class. Severity zero means harmless."""

    markers: Markers
    regression: OrdinalModel
    severities: np.ndarray


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return the batch-wide word position and feature hash of every word and stem, plus each text's word hashes."""
    words = split_normalized_words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    positions = [np.arange(len(lengths))]
    features = [hashes.values]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        positions.append(eligible)
        features.append(
            hash_spans(
                words.data,
                words.starts[eligible],
                np.full(len(eligible), size),
                seed=size,
            )
        )
    return (
        np.concatenate(positions),
        (np.concatenate(features) >> 64 - FEATURE_BITS).view(np.int64),
        hashes,
    )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    split_top_grade: bool = False,
    max_training_rows: int = MAX_TRAINING_ROWS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> SeverityModel:
    """Fit a severity model on the full texts of up to ``max_training_rows`` labelled ids, sampled by id hash.

    Grades are non-negative integers, where zero means harmless. Labels with a null id or a null or negative grade are
    ignored, as are null texts. Duplicate ids resolve to the highest grade and the lexicographically greatest text.
    If there are no toxic examples, the model predicts harmless for every input.

    Use ``split_top_grade`` with binary labels: it promotes the half of the top grade with the highest marker density
    to a new grade.
    """
    grade = F.col(grade_col).cast("long")
    valid_labels_df = (
        labels.where(F.isnotnull(id_col) & (grade >= 0))
        .groupBy(id_col)
        .agg(F.max(grade).alias("grade"))
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64(id_col), id_col).limit(
        max_training_rows
    )
    texts_df = docs.select(id_col, sanitize_utf8(text_col).alias("text")).where(
        "text IS NOT NULL"
    )
    deduped_df = (
        texts_df.join(F.broadcast(sampled_labels_df), id_col)
        .groupBy(id_col, "grade")
        .agg(F.max("text").alias("text"))
    )
    with staging(docs.sparkSession) as materialize:
        train_df = materialize(deduped_df.withColumnRenamed(id_col, "id"))
        markers = _select_markers(train_df)
        features, grades = _collect_features(train_df, markers)

    if split_top_grade and grades.any():
        is_top_grade = grades == grades.max()
        density = features.times(_fit(features, grades)[0].weights)
        grades = grades + (is_top_grade & (density > np.median(density[is_top_grade])))
    return SeverityModel(markers, *_fit(features, grades))


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add the expected ``severity``, median ``grade``, ``toxic_probability`` (of a grade above zero) and ``toxic``.

    ``toxic`` is true when that probability exceeds ``cutoff``. Null or empty text gets the minimum score, like any
    text without markers. Text longer than ``WINDOW_WORDS`` gets the scores of its most toxic window or of the full
    text, whichever is higher. Rows are scored independently.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        spans, text_indices = model.markers.measure_with_windows(texts)
        sort_order = np.lexsort((-spans.times(model.regression.weights), text_indices))
        probs = model.regression.probabilities(spans)[
            sort_order[run_offsets(text_indices[sort_order])[:-1]]
        ]
        toxic_prob = probs[:, model.severities > 0].sum(axis=1).clip(0, 1)
        median = model.severities[np.argmax(np.cumsum(probs, axis=1) >= 0.5, axis=1)]
        severity = (probs * model.severities).sum(axis=1)
        return as_structs(
            severity=severity,
            grade=median,
            toxic_probability=toxic_prob,
            toxic=toxic_prob > cutoff,
        )

    return add_columns(docs, sanitize_utf8(text_col), score_batch, SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` flags as toxic, returning only the input columns."""
    packed_df = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return score_toxicity(packed_df, model, cutoff).where("NOT toxic").select("row.*")


def _select_markers(train_df: DataFrame) -> Markers:
    def count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        positions, features, words = extract_hashed_features(batch["text"])
        keys = np.sort(features * len(batch) + words.owners[positions])
        features, text_indices = np.divmod(keys[run_offsets(keys)[:-1]], len(batch))
        is_toxic = Ragged(
            batch["grade"].to_numpy()[text_indices] > 0, run_offsets(features)
        )
        toxic = is_toxic.reduce(np.add)
        counts = {
            "feature": features[is_toxic.offsets[:-1]],
            "toxic": toxic,
            "harmless": is_toxic.lengths - toxic,
        }
        return pa.record_batch(counts)

    n_toxic, n_harmless = train_df.agg(
        F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)
    ).first()
    toxic_count = F.col("toxic")
    harmless_count = F.col("harmless")
    # Smooth both counts with the same small prior rate, which shrinks the ratio of rare features toward one.
    prior = (n_toxic + 1) / (n_harmless + 1)
    log_ratio = F.log((toxic_count + prior) / (harmless_count + 1) / prior)
    top_features = (
        map_batch_slices(
            train_df.select("text", "grade"),
            count_document_frequencies,
            "feature long, toxic long, harmless long",
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .where((toxic_count >= MIN_MARKER_DOCUMENTS) & (log_ratio >= MIN_LOG_RATIO))
        .orderBy(F.desc(toxic_count * log_ratio), "feature")
        .limit(MAX_MARKERS)
        .select("feature", log_ratio.alias("log_ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return Markers(
        top_features["feature"].to_numpy(), top_features["log_ratio"].to_numpy()
    )


def _collect_features(
    train_df: DataFrame, markers: Markers
) -> tuple[SparseRows, np.ndarray]:
    def vectorize_batch(texts: pa.Array) -> pa.StructArray:
        matrix = markers.measure(texts)
        columns = Ragged.from_lengths(
            matrix.columns.astype(np.int16),
            np.bincount(matrix.rows, minlength=len(texts)),
        )
        values = columns.with_values(matrix.values.astype(np.float32))
        return as_structs(columns=columns.to_lists(), values=values.to_lists())

    features_df = add_columns(
        train_df,
        F.col("text"),
        vectorize_batch,
        "columns array<short>, values array<float>",
    )
    table = features_df.drop("text").toArrow().sort_by("id")
    columns = Ragged.from_arrow(table["columns"])
    values = Ragged.from_arrow(table["values"]).values
    shape = len(table), len(markers.features)
    return (
        SparseRows(columns.owners, columns.values.astype(np.int64), values, shape),
        table["grade"].to_numpy(),
    )


def _fit(features: SparseRows, grades: np.ndarray) -> tuple[OrdinalModel, np.ndarray]:
    severities, ranks = np.unique(grades, return_inverse=True)
    return fit_ordinal(features, ranks, LASSO, RIDGE), (
        severities if len(grades) else np.zeros(1, np.int64)
    )
