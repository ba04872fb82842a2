"""Trigram profiles match a reference implementation and identify the language of unseen texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.llm import language_id
from loanlens.llm.language_id import (
    Prototypes,
    sum_trigram_vectors,
    fit_prototypes,
    trigram_sign_bits,
    identify_language,
    trigram_weights,
)
from loanlens.llm.queries import document_languages, read_table
from loanlens.llm.words import mix64
from tests.llm.corpora import TextGenerator, collect_sorted, make_documents, table

SCHEMA = "text string, lang string"
# Synthetic languages; the first two share an alphabet.
LANGUAGES = {
    "aa": TextGenerator(1, n_words=200),
    "bb": TextGenerator(2, n_words=200),
    "cc": TextGenerator(3, "абвгдежзиклмно", 200),
}


@pytest.fixture(scope="module")
def prototypes(spark) -> Prototypes:
    rows = [
        (generator.text(100), lang)
        for lang, generator in LANGUAGES.items()
        for _ in range(20)
    ]
    return fit_prototypes(
        table(
            spark, [*rows, rows[0], (None, "xx"), ("123", "yy"), ("abc", None)], SCHEMA
        )
    )


def reference_profile(text: str | None) -> np.ndarray:
    def letter_vector(character: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(
            mix64(ord(character) * 4 + np.arange(4)).view(np.uint8)
        ).astype(int)

    padded = f" {' '.join(re.findall('[abcé中]+', (text or '').lower()))} "
    profile = np.zeros(256)
    for (first, second, third), count in Counter(
        zip(padded, padded[1:], padded[2:])
    ).items():
        profile += (
            round(4 * count**0.5)
            * np.roll(letter_vector(first), 128)
            * np.roll(letter_vector(second), 64)
            * letter_vector(third)
        )
    return profile


@given(
    st.lists(st.none() | st.text("abcAÉ中 1.\n", max_size=30), min_size=1, max_size=5)
)
@settings(deadline=None)
def test_profile_sums_products_of_rotated_letter_vectors(texts):
    trigrams, weights = trigram_weights(pa.array(texts, pa.string()))
    profiles = sum_trigram_vectors(
        trigrams.owners, trigrams.values, weights, (len(texts), 256)
    )
    assert np.array_equal(profiles, [reference_profile(text) for text in texts])


def test_permuted_trigrams_have_nearly_orthogonal_vectors():
    trigrams, _ = trigram_weights(pa.array(["abc bca cba aaa"]))
    vectors = 1.0 - 2.0 * trigram_sign_bits(trigrams.values, 2048)
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(len(vectors))).max() < 0.1


def test_identifies_language_of_short_and_long_unseen_texts(spark, prototypes):
    labeled_texts = [
        (generator.text(length), lang)
        for lang, generator in LANGUAGES.items()
        for length in [15] * 100 + [30_000]
    ]
    rows = identify_language(table(spark, labeled_texts, SCHEMA), prototypes).collect()
    assert prototypes.languages == list(LANGUAGES)
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_not_just_prefix(spark, prototypes):
    text = f"{LANGUAGES['aa'].text(2_000)} {LANGUAGES['bb'].text(20_000)}"
    assert (
        identify_language(make_documents(spark, [text]), prototypes).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_scores_ignore_case(
    spark, prototypes
):
    texts = [None, "", " ", "12 ½ … 🙂 \u0301", "中", "Ab", "ab"]
    rows = collect_sorted(
        identify_language(
            make_documents(spark, texts).withColumn("score", F.lit("old")), prototypes
        )
    )
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert rows[4].lang_pred in LANGUAGES and rows[5][2:] == rows[6][2:]
    assert identify_language(make_documents(spark, []), prototypes).collect() == []


def test_ties_break_alphabetically_and_empty_model_returns_und(spark):
    docs = table(spark, [("same words", "zz"), ("same words", "mm")], SCHEMA)
    assert identify_language(docs, fit_prototypes(docs)).first()[2:] == ("mm", 1.0)
    assert identify_language(docs, fit_prototypes(docs.limit(0))).first()[2:] == (
        "und",
        0.0,
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_prototypes(table(spark, [("a", "aa"), ("b", "bb")], SCHEMA))


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == docs.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.95
