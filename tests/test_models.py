"""Tests for encoding, training and explanations. Models are evaluated on holdout rows, not against fixed scores."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from loanlens.modeling import encoding, explain, scorecard, splits, training
from tests.books import INF, NAN, START, make_df
from tests.compare import assert_same_rows, scorecard_gradient

EXAMPLE_SCHEMA = ", ".join(
    ["facility_id string", "borrower_id string", "period_end_date date", "label int"]
    + [f"{column} string" for column in encoding.CATEGORICAL_PREDICTORS]
    + [f"{column} double" for column in encoding.NUMERIC_PREDICTORS]
)


def make_example(index: int, label: int = 0, **predictors) -> tuple:
    return (
        f"F{index:03}",
        f"B{index // 3}",
        START,
        label,
        *(predictors.get(name) for name in encoding.PREDICTORS),
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return facilities whose label correlates with max days past due, with some null and non-finite predictors."""
    rng = np.random.default_rng(4)
    rows = [
        make_example(
            i,
            label=int(max_dpd + rng.normal(0, 15) > 60),
            dpd_max_trailing6=float(max_dpd),
            industry=["Retail", "Energy", "", None][i % 4],
            annual_revenue=[rng.random(), None, NAN, INF][i % 7 % 4],
        )
        for i, max_dpd in enumerate(rng.integers(0, 100, 400))
    ]
    return make_df(spark, EXAMPLE_SCHEMA, rows)


@pytest.fixture(scope="module")
def forest(examples):
    return training.fit_model(examples, training.forest().setNumTrees(10))


class TestEncoder:
    def vectors(self, spark, train_rows, rows):
        encoded_df = encoding.fit_encoder(
            make_df(spark, EXAMPLE_SCHEMA, train_rows)
        ).transform(make_df(spark, EXAMPLE_SCHEMA, rows))
        return [
            row[0]
            for row in encoded_df.orderBy("facility_id")
            .select(vector_to_array(F.col("features")))
            .collect()
        ]

    def test_orders_categories_by_frequency_then_value_and_encodes_unseen_as_zeros(
        self, spark
    ):
        train_rows = [
            make_example(i, industry=value)
            for i, value in enumerate(["b", "b", "c", "a", None])
        ]
        rows = [
            make_example(i, industry=value)
            for i, value in enumerate(["b", "a", "c", "B", None])
        ]
        one_hot_vectors = [
            vector[: -len(encoding.NUMERIC_PREDICTORS)]
            for vector in self.vectors(spark, train_rows, rows)
        ]
        assert one_hot_vectors == [
            [1, 0, 0],
            [0, 1, 0],
            [0, 0, 1],
            [0, 0, 0],
            [0, 0, 0],
        ]

    def test_imputes_missing_values_with_mean_of_finite_training_values(self, spark):
        train_rows = [
            make_example(i, credit_limit=value)
            for i, value in enumerate([1.0, 4.0, None, NAN, -INF])
        ]
        rows = [
            make_example(i, credit_limit=value)
            for i, value in enumerate([100.0, None, NAN, INF])
        ]
        assert self.vectors(spark, train_rows, rows) == [
            [0, 0, limit] + [0] * 7 for limit in (100.0, 2.5, 2.5, 2.5)
        ]

    def test_raises_on_too_many_categories(self, examples, monkeypatch):
        monkeypatch.setattr(encoding, "MAX_CATEGORIES", 2)
        with pytest.raises(ValueError, match="too many"):
            encoding.fit_encoder(examples)

    def test_non_zero_slots_matches_vectors_and_ignores_category_limit(
        self, examples, monkeypatch
    ):
        df = splits.with_holdout_split(examples)
        encoded_rows = (
            encoding.fit_encoder(splits.training_rows(df)).transform(df).collect()
        )
        expected = {
            (row.facility_id, slot): x
            for row in encoded_rows
            for slot, x in enumerate(row.features.toArray())
            if x
        }
        monkeypatch.setattr(encoding, "MAX_CATEGORIES", 2)
        assert {
            row[:2]: row.value for row in encoding.non_zero_slots(df).collect()
        } == pytest.approx(expected)


def test_max_training_rows_does_not_limit_encoding_or_scoring(examples):
    sampled_model = training.fit_models(
        examples, {"model": training.regression()}, max_training_rows=100
    )["model"]
    assert 70 < sampled_model.stages[-1].summary.predictions.count() < 130
    assert (
        sampled_model.stages[0].getStatement()
        == encoding.fit_encoder(examples).stages[0].getStatement()
    )
    assert (
        training.with_score(sampled_model, examples).dropna(subset="risk_score").count()
        == 400
    )


def test_model_fitted_on_empty_data_cannot_overwrite_saved_model(
    examples, forest, tmp_path
):
    training.save_model(forest, str(tmp_path))
    with pytest.raises(ValueError, match="must not replace"):
        training.save_model(
            training.fit_model(examples.limit(0), training.decision_tree()),
            str(tmp_path),
        )
    assert training.load_model(str(tmp_path)).stages[-1].getNumTrees == 10


def test_forest_training_is_independent_of_partitioning(examples, forest):
    refitted_model = training.fit_model(
        examples.repartition(5), training.forest().setNumTrees(10)
    )
    assert_same_rows(
        training.with_score(refitted_model, examples),
        training.with_score(forest, examples),
    )


def test_loaded_model_matches_fitted_model(examples, forest, tmp_path):
    training.save_model(forest, str(tmp_path / "model"))
    loaded_model = training.load_model(str(tmp_path / "model"))
    assert_same_rows(
        training.with_score(loaded_model, examples),
        training.with_score(forest, examples),
    )
    assert encoding.slot_predictors(loaded_model) == encoding.slot_predictors(forest)


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(examples, label):
    models = training.fit_models(
        examples.where(F.col("label") == label), training.standard_classifiers()
    )
    for model in models.values():
        assert training.with_score(model, examples).select(
            "risk_score"
        ).distinct().collect() == [(label,)]


def test_empty_training_set_warns_and_predicts_uniform_probability(examples, caplog):
    classifiers = {
        **training.standard_classifiers(),
        "boosted": training.boosted_trees().setMaxIter(2),
    }
    for model in training.fit_models(examples.limit(0), classifiers).values():
        (score,) = {
            row.risk_score for row in training.with_score(model, examples).collect()
        }
        assert score == pytest.approx(0.5, abs=0.1)
    assert "no training rows" in caplog.text


def test_folds_are_grouped_by_borrower(examples):
    folds = (
        splits.with_fold(examples, 4)
        .groupBy("borrower_id")
        .agg(F.collect_set("fold"))
        .collect()
    )
    assert {tuple(row[1]) for row in folds} == {(0,), (1,), (2,), (3,)}


def test_base_score_plus_contributions_equals_risk_score(examples, forest):
    rows = explain.with_contributions(forest, examples).collect()
    assert [row.base_score + sum(row.contributions) for row in rows] == pytest.approx(
        [row.risk_score for row in rows]
    )
    unused_predictor_index = encoding.PREDICTORS.index("credit_limit")
    assert {row.contributions[unused_predictor_index] for row in rows} == {0.0}


def test_informative_predictor_ranks_first_in_importance_and_reasons(
    spark, examples, forest
):
    assert (
        explain.importance(spark, forest).where("importance_rank = 1").first().predictor
        == "dpd_max_trailing6"
    )
    reasons_df = explain.top_reasons(
        forest, examples.where("dpd_max_trailing6 > 85")
    ).where("reason_rank = 1")
    assert set(reasons_df.select("predictor", "raises_score").collect()) == {
        ("dpd_max_trailing6", True)
    }


def test_scorecard_converges_on_separable_data_with_constant_predictor(spark):
    separable_rows = [(float(x), 0.1, int(x > 47)) for x in range(50)]
    df = make_df(spark, "x double, c double, y int", [*separable_rows, (NAN, 0.1, 1)])
    report = scorecard.odds_ratios(df, ["x", "c"], "y").collect()
    ratios = {row.term: row.odds_ratio for row in report}
    assert ratios["c"] == 1 and {row.row_count for row in report} == {50}
    assert scorecard_gradient(
        df.toPandas().assign(c=0.0), ["x", "c"], "y", ratios
    ) == pytest.approx(0, abs=1e-10)


def test_scorecard_returns_null_odds_ratios_for_single_class(spark):
    report_df = scorecard.odds_ratios(
        make_df(spark, "x double, y int", [(1.0, 0), (2.0, 0)]), ["x"], "y"
    )
    assert sorted(report_df.collect()) == [("intercept", None, 2), ("x", None, 2)]
