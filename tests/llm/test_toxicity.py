"""The ordinal regression recovers a known model and ranks unseen texts correctly by severity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal, loss_gradient
from loanlens.llm.queries import read_table, train_severity_model, toxicity_grades
from loanlens.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted,
    make_documents,
    table,
)

LABEL_SCHEMA = "doc_id long, grade int"
# These insults are made up for the test.
INSULTS = {0: [], 2: ["dunderling", "fopwit"], 5: ["grelgash", "vorthrax"]}


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape)


def make_graded_texts(prose: TextGenerator, count: int) -> tuple[list[str], list[int]]:
    texts = []
    grades = prose.random.choices(list(INSULTS), [4, 1, 1], k=count)
    for grade in grades:
        words = prose.words(prose.random.randint(10, 150))
        words += INSULTS[grade] * (1 + len(words) // 50)
        texts.append(" ".join(prose.random.sample(words, len(words))))
    return texts, grades


@pytest.fixture(scope="module")
def prose() -> TextGenerator:
    return TextGenerator(8)


@pytest.fixture(scope="module")
def model(spark, prose) -> SeverityModel:
    texts, grades = make_graded_texts(prose, 700)
    edge_case_labels = [
        (None, 5),
        (0, None),
        (1, -1),
        (2, grades[2]),
        (700, 5),
        (9999, 2),
    ]
    docs = make_documents(spark, [*texts, None]).withColumn("grade", F.lit("clash"))
    return fit_severity(
        docs,
        table(spark, [*enumerate(grades), *edge_case_labels], LABEL_SCHEMA),
        max_training_rows=600,
    )


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = to_sparse_rows(rng.random((50, 3)))
    grades = rng.integers(0, 4, 50)
    point = np.array([0.5, 1.0, 2.0, -1.0, 0.5, 3.0])

    def loss(params: np.ndarray) -> float:
        return -np.log(
            OrdinalModel(params[:3], params[3:]).probabilities(features)[
                np.arange(50), grades
            ]
        ).sum()

    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(6)
    ]
    assert loss_gradient(
        OrdinalModel(point[:3], point[3:]), features, grades
    ) == pytest.approx(numerical_gradient, rel=1e-5)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    matrix = 1.0 * (rng.random((8000, 4)) < 0.3)
    weights = [0.0, 1.0, 2.0, 3.0]
    thresholds = [0.5, 2.0, 4.0]
    grades = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=8000))
    fitted = fit_ordinal(to_sparse_rows(matrix), grades, lasso=0, ridge=0)
    assert fitted.weights == pytest.approx(weights, abs=0.15)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_grade_and_severity_of_unseen_texts(spark, prose, model):
    texts, grades = make_graded_texts(prose, 300)
    rows = collect_sorted(score_toxicity(make_documents(spark, texts), model))
    assert np.mean([row.grade == grade for row, grade in zip(rows, grades)]) > 0.97
    assert (
        np.mean([abs(row.severity - grade) for row, grade in zip(rows, grades)]) < 0.15
    )
    assert [row.toxic for row in rows] == [grade > 0 for grade in grades]


def test_edge_case_texts_are_non_toxic_and_columns_are_preserved(spark, prose, model):
    non_toxic_texts = [*EDGE_CASE_TEXTS, prose.text(30_000), None]
    toxic_text = f"{prose.text(2_000)} {'GRELGASH, vorthrax! ' * 30}"
    docs = make_documents(spark, [*non_toxic_texts, toxic_text]).withColumns(
        {"toxic": F.lit("old"), "row": F.lit(1)}
    )
    assert [row.toxic for row in collect_sorted(score_toxicity(docs, model))] == [
        False
    ] * len(non_toxic_texts) + [True]
    assert collect_sorted(drop_toxic(docs, model)) == [
        (doc_id, text, "old", 1) for doc_id, text in enumerate(non_toxic_texts)
    ]
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("n_words", [20_000, 100_000])
def test_long_texts_are_graded_by_insult_density(spark, model, n_words):
    generator = TextGenerator(8)
    lines = [generator.words(48) for _ in range(n_words // 50)]
    texts = [
        " ".join(word for line in lines for word in line + insults)
        for insults in INSULTS.values()
    ]
    rows = collect_sorted(score_toxicity(make_documents(spark, texts), model))
    assert [(row.grade, row.toxic) for row in rows] == [
        (grade, grade > 0) for grade in INSULTS
    ]


def test_detects_toxic_passage_at_any_offset_in_long_text(spark, model):
    words = TextGenerator(8).words(50_111)
    offsets = [0, 240, 490, 25_000, 50_111]
    texts = [
        " ".join(words[:offset] + INSULTS[5] * 10 + words[offset:])
        for offset in offsets
    ]
    rows = collect_sorted(
        score_toxicity(
            make_documents(spark, ["one", *texts, None, " ".join(words)]), model
        )
    )
    assert [row.toxic for row in rows] == [False, *[True] * len(offsets), False, False]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "no toxic label"]
)
def test_predicts_non_toxic_when_trained_without_toxic_labels(spark, labels):
    docs = make_documents(spark, ["a b", "c d"])
    fitted = fit_severity(
        docs, table(spark, labels, LABEL_SCHEMA), split_top_grade=True
    )
    assert [row[2:] for row in score_toxicity(docs, fitted).collect()] == [
        (0.0, 0, 0.0, False)
    ] * 2


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    fitted = fit_severity(
        docs, labels.where("doc_id % 4 > 0"), grade_col="toxic", split_top_grade=True
    )
    held_out_df = docs.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    y_true, y_pred = np.array(
        score_toxicity(held_out_df, fitted).select("truth", "toxic").collect()
    ).T
    assert fitted.severities.tolist() == [0, 1, 2]
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.005


def test_concatenated_sample_documents_keep_their_label_in_every_language(
    spark, large_dir
):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    groups = (
        docs.join(labels, "doc_id")
        .groupBy("lang", "toxic")
        .agg(F.sort_array(F.collect_list("text")))
        .collect()
    )
    rng, cases = np.random.default_rng(0), []
    for lang, toxic, texts in sorted(groups):
        words = [
            word
            for i in rng.integers(len(texts), size=1000)
            for word in texts[i].split()
        ]
        cases += [
            (lang, size, bool(toxic), " ".join(words[:size]))
            for size in (20_000, 100_000)
        ]
    concatenated_df = table(
        spark, cases, "lang string, size long, truth boolean, text string"
    )
    scored_df = score_toxicity(concatenated_df, train_severity_model(spark, large_dir))
    assert (
        len(cases) == 16
        and scored_df.where("toxic != truth").select("lang", "size", "truth").collect()
        == []
    )


def test_query_grades_every_document(spark, small_dir):
    rows = collect_sorted(toxicity_grades(spark, small_dir))
    assert [row.doc_id for row in rows] == [
        row.doc_id for row in collect_sorted(read_table(spark, small_dir, "documents"))
    ]
    assert all(0 <= row.toxic_probability <= row.severity <= 2 for row in rows)
