"""Benchmark decontamination: detect test items that have leaked into training documents.

Each document is run as a BM25 query, using block-max WAND, against an index of subqueries: an item's question, its
answer and its overlapping n-grams. Each subquery's threshold is a lower bound on the score of any leak, so retrieval
has no false negatives. Candidates are then verified by n-gram overlap with the question and answer. A leak's score is
the fraction of the item's BM25 weight found in the best passage. The documents are never shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlens.llm.batches import add_columns, map_batch_slices, sanitize_utf8
from loanlens.llm.lookups import skew_join, anti_join
from loanlens.llm.ragged import (
    Ragged,
    as_structs,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    iter_row_batches,
)
from loanlens.llm.wand import WEIGHT_UNIT, BlockMaxIndex
from loanlens.llm.words import (
    covered_word_mask,
    split_normalized_words,
    ngram_starts,
    mix64,
    rolling_hashes,
)
from loanlens.operators.frames import union_all
from loanlens.workspace import Stage, stage, staging

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
SATURATION, LENGTH_EFFECT = 1.2, 0.75

# Longer items are split into several entries. Passages overlap by this many words, so a copied entry fits in one.
ENTRY_WORDS = 64
PASSAGE_STRIDE = 64
# Approximate words per broadcast index. Larger benchmarks are sharded, with one scan of the documents per shard.
INDEX_WORDS = 1_000_000
VERIFY_BATCH_SIZE = 1 << 19
SCORE_BATCH_SIZE = 1 << 13

Numbers = TypeVar("Numbers", Column, np.ndarray)

LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item's word matches if it is in an n-gram of ``run_words`` words that also occurs in the document. The question
    and the answer each count only if at least ``min_overlap`` of their words match, and together they must contribute
    ``min_words`` matches, or every word of a shorter item. A verbatim match of ``long_run_words`` words always counts.
    """

    run_words: int = 3
    min_overlap: float = 0.6
    min_words: int = 8
    long_run_words: int = 13


@dataclass(frozen=True)
class ItemIndex:
    """A shard of items with their word hashes and BM25 indexes for retrieval (``clues``) and scoring (``entries``)."""

    item_ids: pa.Array
    questions: Ragged
    answers: Ragged
    words: Ragged
    clue_items: np.ndarray
    clues: BlockMaxIndex
    entry_items: np.ndarray
    entries: BlockMaxIndex


def split_items(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Split ``text_col`` into ``question`` and ``answer``. If there are several sentences, the last is the answer."""
    question = F.regexp_extract(text_col, r"(?s)^(.*(?:[.?!:]\s|\n))\s*\S", 1)
    question = F.when(question != "", question).otherwise(F.col(text_col))
    return items.withColumns(
        {
            "question": question,
            "answer": F.substr(F.col(text_col), F.length(question) + 1),
        }
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    text_col: str = "text",
    id_col: str = "doc_id",
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Find the items (``item_id``, ``question``, ``answer``) that each document contains according to ``rule``.

    Returns ``doc_id``, ``item_id``, the best passage's ``score``, and ``question_overlap`` and ``answer_overlap``, the
    fraction of words matched, or null for a part with no words. Case and punctuation are ignored.

    Null and empty texts never match, and items shorter than ``rule.run_words`` are skipped. Long texts and items are
    not truncated. Ids may be null or duplicated: each row is evaluated independently. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_utf8(text_col).alias("text"),
    )
    with staging(spark) as materialize:
        hashed = materialize(
            _hash_items(items).where(F.size("words") >= rule.run_words)
        )
        n_words, n_entries = hashed.agg(
            F.sum(F.size("words")), F.sum(F.ceil(F.size("words") / ENTRY_WORDS))
        ).first()
        if not n_words:
            return spark.createDataFrame(LEAK_SCHEMA.empty_table())
        postings = materialize(
            _build_postings(hashed, n_entries, n_words / n_entries, materialize)
        )
        n_shards = math.ceil(n_words / index_words)
        shard_filters = [
            F.pmod(F.xxhash64("item_no"), n_shards) == shard
            for shard in range(n_shards)
        ]
        indexes = (
            _index(hashed.where(in_shard), postings.where(in_shard), rule)
            for in_shard in shard_filters
        )
        broadcasts = [spark.sparkContext.broadcast(index) for index in indexes]
    schema = from_arrow_schema(LEAK_SCHEMA)
    return union_all(
        map_batch_slices(texts, partial(_search, index, rule), schema)
        for index in broadcasts
    )


def flag_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and the ``find_leaks`` columns of its top item.

    Score ties go to the smaller item id. Rows with the same id share their results, and null ids are never flagged.
    """
    leak_cols = LEAK_SCHEMA.names[1:]
    top_leak = F.min(F.struct((-F.col("score")).alias("rank"), *leak_cols))
    leaks = find_leaks(docs, items, id_col=id_col, **options)
    stats = leaks.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), top_leak.alias("best")
    )
    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"))
        .join(stats, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            *[F.col("best")[name].alias(name) for name in leak_cols],
        )
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_leaks`` would mark as contaminated, preserving all columns."""
    leaks = find_leaks(docs, items, id_col=id_col, **options)
    return anti_join(docs, stage(leaks.select(F.col("doc_id").alias(id_col))), id_col)


def _hash_items(items: DataFrame) -> DataFrame:
    hashed = items.select(F.col("item_id").cast("long"), "question", "answer")
    for part in ("question", "answer"):
        hashed = add_columns(
            hashed,
            sanitize_utf8(part),
            partial(_hash_words, part),
            f"{part} array<long>",
        )
    return hashed.withColumns(
        {
            "words": F.concat("question", "answer"),
            "item_no": F.monotonically_increasing_id(),
        }
    )


def _hash_words(name: str, texts: pa.Array) -> pa.StructArray:
    words = split_normalized_words(texts).hashes()
    return as_structs(
        **{name: words.with_values(words.values.view(np.int64)).to_lists()}
    )


def _build_postings(
    items: DataFrame, n_entries: int, mean_length: float, keep: Stage
) -> DataFrame:
    """Return each entry's terms with their IDF (``rarity``) and BM25 weights, normalized to sum to one per entry."""
    n_words = F.size("words").cast("long")
    n_parts = F.ceil(n_words / ENTRY_WORDS)
    start, end = (
        F.floor(n_words * (F.col("part") + offset) / n_parts) for offset in (0, 1)
    )
    term_freqs = keep(
        items.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .select(
            "item_no",
            "part",
            (end - start).alias("length"),
            F.explode(
                F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
            ).alias("term"),
        )
        .groupBy("item_no", "part", "length", "term")
        .count()
    )
    doc_freqs = keep(term_freqs.groupBy("term").agg(F.count("*").alias("size")))
    idf = F.log1p((n_entries - F.col("size") + 0.5) / (F.col("size") + 0.5))
    weight = _bm25(idf, F.col("count"), F.col("length") / mean_length)
    return skew_join(term_freqs, doc_freqs, "term", sizes=doc_freqs).select(
        "item_no",
        "part",
        "length",
        "term",
        idf.alias("rarity"),
        (weight / F.sum(weight).over(Window.partitionBy("item_no", "part"))).alias(
            "weight"
        ),
    )


def _bm25(idf: Numbers, term_freq: Numbers, relative_length: Numbers) -> Numbers:
    length_norm = SATURATION * (1 - LENGTH_EFFECT + LENGTH_EFFECT * relative_length)
    return idf * term_freq * (SATURATION + 1) / (term_freq + length_norm)


def _index(items: DataFrame, postings: DataFrame, rule: LeakRule) -> ItemIndex:
    item_table = items.toArrow().sort_by("item_no")
    posting_table = postings.toArrow()
    item_indices = np.searchsorted(
        item_table["item_no"].to_numpy(), posting_table["item_no"].to_numpy()
    )
    # Entries of similar length have similar weights, so sorting by length keeps the block maxima tight.
    keys = np.stack(
        [
            posting_table["length"].to_numpy(),
            item_indices,
            posting_table["part"].to_numpy(),
        ],
        axis=1,
    )
    entries, entry_ids = np.unique(keys, axis=0, return_inverse=True)
    index = BlockMaxIndex(
        posting_table["term"].to_numpy().view(np.uint64),
        entry_ids.ravel(),
        posting_table["weight"].to_numpy(),
    )
    texts = [
        Ragged.from_arrow(item_table[part]) for part in ("question", "answer", "words")
    ]
    subquery_items, subqueries, min_matches = _build_subqueries(*texts, rule)
    terms, first_idx = np.unique(posting_table["term"].to_numpy(), return_index=True)
    subquery_index = _build_subquery_index(
        subqueries,
        min_matches,
        terms,
        posting_table["rarity"].to_numpy()[first_idx],
        rule.run_words,
    )
    return ItemIndex(
        item_table["item_id"].combine_chunks(),
        *texts,
        subquery_items,
        subquery_index,
        entries[:, 1],
        index,
    )


def _build_subqueries(
    questions: Ragged, answers: Ragged, words: Ragged, rule: LeakRule
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return each subquery's item, words and minimum match count. Every leak reaches the minimum of some subquery."""
    subqueries = []
    min_total = np.minimum(words.lengths, rule.min_words)
    is_answer_longer = answers.lengths > questions.lengths
    for part_idx, part in enumerate((questions, answers)):
        # If both parts count, the longer one retrieves the item. The shorter is needed only when it is a leak by itself.
        min_from_part = min_total - np.where(
            is_answer_longer == part_idx, words.lengths - part.lengths, 0
        )
        min_matches = np.maximum(
            min_from_part, np.floor(rule.min_overlap * part.lengths)
        ).clip(min=1)
        min_matches += min_matches / np.maximum(part.lengths, 1) < rule.min_overlap
        items = np.flatnonzero(part.lengths >= min_matches)
        subqueries.append(
            (items, part.take(items).values, part.lengths[items], min_matches[items])
        )

    # A long verbatim match fully contains one of these overlapping n-grams, wherever it starts.
    stride = math.ceil(rule.long_run_words / 3)
    width = rule.long_run_words - stride + 1
    starts = ngram_starts(words, width)
    starts = starts.where(concat_ranges(0, starts.lengths) % stride == 0)
    widths = np.full(len(starts.values), width)
    subqueries.append(
        (
            starts.owners,
            words.values[concat_ranges(starts.values, widths)],
            widths,
            widths,
        )
    )
    items, values, lengths, min_matches = map(np.concatenate, zip(*subqueries))
    return items, Ragged.from_lengths(values, lengths), min_matches


def _build_subquery_index(
    subqueries: Ragged,
    min_matches: np.ndarray,
    terms: np.ndarray,
    idfs: np.ndarray,
    ngram_size: int,
) -> BlockMaxIndex:
    """Build the subqueries' BM25 index, dividing weights by each one's threshold so that any leak scores at least one."""
    rows = subqueries.owners
    term_ids = np.searchsorted(terms, subqueries.values)
    _, first_idx, postings, term_freqs = np.unique(
        rows * len(terms) + term_ids,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    weights = _bm25(
        idfs[term_ids],
        term_freqs[postings],
        subqueries.lengths[rows] * len(subqueries) / max(len(rows), 1),
    )
    thresholds = _score_lower_bounds(
        subqueries.with_values(weights / term_freqs[postings]), min_matches, ngram_size
    )
    return BlockMaxIndex(
        subqueries.values[first_idx].view(np.uint64),
        rows[first_idx],
        (weights / thresholds[rows])[first_idx],
    )


def _score_lower_bounds(
    weights: Ragged, min_matches: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a per-row lower bound on the total weight of ``min_matches`` words in spans of ``ngram_size`` or more.

    Such spans can be split into n-grams shorter than ``2 * ngram_size``, so each word contributes at least the lowest
    mean weight of any such n-gram that contains it.
    """
    min_means = np.where(
        weights.lengths[weights.owners] < ngram_size, weights.values, np.inf
    )
    for width in range(ngram_size, 2 * ngram_size):
        positions = ngram_starts(weights, width).values + np.arange(width)[:, None]
        np.minimum.at(
            min_means,
            positions.ravel(),
            np.tile(weights.values[positions].mean(axis=0), width),
        )

    is_lowest = concat_ranges(0, weights.lengths) < min_matches[weights.owners]
    sorted_weights = (
        weights.with_values(w[np.lexsort((w, weights.owners))])
        for w in (weights.values, min_means)
    )
    return np.maximum(*(w.where(is_lowest).reduce(np.add) for w in sorted_weights))


def _search(shared: Broadcast, rule: LeakRule, docs: pa.RecordBatch) -> pa.RecordBatch:
    index = shared.value
    words = split_normalized_words(docs["text"]).hashes()
    rows, items = _retrieve_candidates(index, words)

    parts = index.questions, index.answers
    lengths = np.stack(
        [part.offsets[items + 1] - part.offsets[items] for part in parts]
    )
    n_matched = np.zeros_like(lengths)
    is_leak = np.zeros(len(items), bool)
    for start, end in iter_row_batches(
        lengths_to_offsets(lengths.sum(axis=0)), VERIFY_BATCH_SIZE
    ):
        batch = [part.take(items[start:end]) for part in parts]
        n_matched[:, start:end] = [
            _count_matched_words(part, words, rows[start:end], rule.run_words)
            for part in batch
        ]
        item_words = index.words.take(items[start:end])
        is_leak[start:end] = (
            _count_matched_words(
                item_words, words, rows[start:end], rule.long_run_words
            )
            > 0
        )
    overlaps = n_matched / np.maximum(lengths, 1)
    is_leak |= (n_matched * (overlaps >= rule.min_overlap)).sum(axis=0) >= np.minimum(
        lengths.sum(axis=0), rule.min_words
    )

    rows, items, overlaps, lengths = (
        rows[is_leak],
        items[is_leak],
        overlaps[:, is_leak],
        lengths[:, is_leak],
    )
    overlap_cols = [
        pa.array(overlap, mask=length == 0)
        for overlap, length in zip(overlaps, lengths)
    ]
    columns = [
        docs["doc_id"].take(rows),
        index.item_ids.take(items),
        _best_passage_scores(index, words, rows, items),
        *overlap_cols,
    ]
    return pa.record_batch(columns, schema=LEAK_SCHEMA)


def _retrieve_candidates(
    index: ItemIndex, docs: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (row, item) pairs for which a subquery's BM25 score reaches its threshold."""
    positions, terms = index.clues.look_up(docs.values)
    queries, _ = Ragged(terms, np.searchsorted(positions, docs.offsets)).counted()
    rows, subquery_ids, _ = index.clues.search(queries, 1)
    return np.divmod(
        np.unique(rows * len(index.item_ids) + index.clue_items[subquery_ids]),
        max(len(index.item_ids), 1),
    )


def _best_passage_scores(
    index: ItemIndex, docs: Ragged, rows: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Return the best passage score of each sorted (row, item) pair, halving the threshold until all are scored."""
    pair_keys = rows * len(index.item_ids) + items
    scores = np.zeros(len(rows))
    threshold = 1.0
    while not scores.all() and threshold * WEIGHT_UNIT > 1:
        unscored_rows = np.unique(rows[scores == 0])
        threshold = threshold / 2
        doc_indices, queries = _split_passages(index.entries, docs.take(unscored_rows))
        for start, end in iter_row_batches(queries.offsets, SCORE_BATCH_SIZE):
            passages, entries, passage_scores = index.entries.search(
                queries.between(start, end), threshold
            )
            hit_keys = (
                unscored_rows[doc_indices[start + passages]] * len(index.item_ids)
                + index.entry_items[entries]
            )
            pair_indices, is_requested = find_sorted(pair_keys, hit_keys)
            np.maximum.at(
                scores, pair_indices[is_requested], passage_scores[is_requested]
            )
    return scores.clip(max=1)


def _split_passages(
    entry_index: BlockMaxIndex, words: Ragged
) -> tuple[np.ndarray, Ragged]:
    """Split documents into overlapping passages. Return each passage's document index and distinct terms."""
    n_passages = np.maximum(-((ENTRY_WORDS - words.lengths) // PASSAGE_STRIDE), 1)
    doc_indices = np.repeat(np.arange(len(words)), n_passages)
    starts = words.offsets[doc_indices] + PASSAGE_STRIDE * concat_ranges(0, n_passages)
    ends = np.minimum(
        starts + PASSAGE_STRIDE + ENTRY_WORDS, words.offsets[doc_indices + 1]
    )

    positions, terms = entry_index.look_up(words.values)
    lo = np.searchsorted(positions, starts)
    hi = np.searchsorted(positions, ends)
    return (
        doc_indices,
        Ragged.from_lengths(terms[concat_ranges(lo, hi - lo)], hi - lo).counted()[0],
    )


def _count_matched_words(
    parts: Ragged, docs: Ragged, rows: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count each part's words covered by an n-gram that also occurs in its document. A short part is one n-gram."""
    n_matched = np.zeros(len(parts), np.int64)
    widths = np.minimum(parts.lengths, ngram_size)
    for width in np.unique(widths[widths > 0]).tolist():
        indices = np.flatnonzero(widths == width)
        selected = parts.take(indices)
        doc_rows = np.unique(rows[indices])
        doc_ngrams = np.sort(_hash_ngrams_by_row(docs.take(doc_rows), doc_rows, width))
        _, is_in_doc = find_sorted(
            doc_ngrams, _hash_ngrams_by_row(selected, rows[indices], width)
        )
        is_matched = covered_word_mask(
            len(selected.values), ngram_starts(selected, width).values[is_in_doc], width
        )
        n_matched[indices] = selected.with_values(is_matched).reduce(np.add)
    return n_matched


def _hash_ngrams_by_row(words: Ragged, rows: np.ndarray, width: int) -> np.ndarray:
    ngrams = _hash_ngrams(words, width)
    return ngrams.values + mix64(rows)[ngrams.owners]


def _hash_ngrams(words: Ragged, width: int) -> Ragged:
    starts = ngram_starts(words, width)
    return starts.with_values(
        rolling_hashes(words.values.view(np.uint64), width)[starts.values]
    )
