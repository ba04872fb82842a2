"""Tests for model training queries on a sample loan book, checking output rows and holdout performance."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from loanlens.modeling import encoding, scorecard, training
from loanlens.plans import forecasts, models
from loanlens.plans.sql import build_statement
from loanlens.workspace import map_concurrently
from tests.compare import (
    brute_force_auc,
    get_expected_result,
    run_sql,
    scorecard_gradient,
)

QUERIES = (
    models.cross_validate_models,
    models.evaluate_model,
    models.score_whole_book,
    forecasts.walk_forward_backtest,
    models.compare_models,
    models.logistic_regression,
    models.random_forest,
    models.score_facilities,
    models.held_out_predictions,
    models.class_probabilities,
    models.predictor_importance,
    models.score_explanations,
    forecasts.forward_default_model,
    forecasts.default_odds_ratios,
)


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    tables = map_concurrently(
        spark, lambda query: query(spark, medium_dir).toArrow().to_pandas(), QUERIES
    )
    return dict(zip(QUERIES, tables))


@pytest.fixture(scope="module")
def book(medium_dir):
    return get_expected_result("labelled_features", medium_dir).to_pandas()


@pytest.fixture(scope="module")
def periods(medium_dir):
    labels_sql = build_statement("forward_default_label")
    features_sql = build_statement("feature_history")
    join_sql = f"({labels_sql}) JOIN ({features_sql}) USING (facility_id, period_end_date, days_past_due)"
    return run_sql(
        f"SELECT * FROM {join_sql} WHERE days_past_due < 90", medium_dir
    ).to_pandas()


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (models.logistic_regression, 0.8),
        (models.held_out_predictions, 0.8),
        (models.random_forest, 0.9),
        (models.score_facilities, 0.9),
    ],
)
def test_holdout_scores_are_complete_and_meet_min_auc(results, book, query, least_auc):
    scored = results[query]
    holdout = book[book.split == "test"]
    assert sorted(zip(scored.facility_id, scored.label)) == sorted(
        zip(holdout.facility_id, holdout.label)
    )
    assert scored.risk_score.between(0, 1).all()
    assert brute_force_auc(scored.risk_score, scored.label) >= least_auc
    assert scored.risk_score.mean() == pytest.approx(scored.label.mean(), abs=0.05)


def test_predictions_and_probabilities_are_consistent_with_score(results, book):
    scored = results[models.logistic_regression]
    probabilities = results[models.class_probabilities]
    assert (scored.prediction == (scored.risk_score > 0.5)).all()
    assert len(probabilities) == len(book)
    assert np.allclose(probabilities.sound_probability + probabilities.risk_score, 1)


def test_saved_forest_scores_all_facilities_and_matches_fitted_model(results, book):
    all_scores = results[models.score_whole_book].set_index("facility_id")
    holdout_scores = results[models.score_facilities].set_index("facility_id")
    assert all_scores.split.to_dict() == book.set_index("facility_id").split.to_dict()
    assert np.allclose(
        all_scores.risk_score[holdout_scores.index], holdout_scores.risk_score
    )


def test_every_facility_is_tested_in_exactly_one_fold(results, book):
    report = results[models.cross_validate_models]
    assert (
        len(report) == 8 and (report.train_rows + report.test_rows == len(book)).all()
    )
    assert (report.groupby("model").test_positives.sum() == book.label.sum()).all()
    assert (report[report.model == training.FOREST].auc >= 0.85).all()


def test_predictors_with_target_leakage_have_highest_importance(results):
    report = results[models.predictor_importance].sort_values("importance_rank")
    assert set(report.predictor) == set(
        encoding.PREDICTORS
    ) and report.importance.sum() == pytest.approx(1)
    assert set(report.predictor[:2]) == {
        "dpd_max_trailing6",
        "payment_ratio_trailing3_avg",
    }


def test_every_facility_has_three_reasons_ranked_by_contribution(results, book):
    reasons = results[models.score_explanations].sort_values(
        ["facility_id", "reason_rank"]
    )
    assert Counter(reasons.facility_id) == dict.fromkeys(book.facility_id, 3)
    assert (reasons.groupby("facility_id").contribution.diff().dropna() <= 0).all()


def test_forecast_meets_min_auc_on_out_of_time_periods(results, periods):
    forecast = results[forecasts.forward_default_model]
    test_periods = periods[periods.period_end_date > date(2023, 12, 31)]
    key_columns = ["facility_id", "period_end_date", "default_next3"]
    assert sorted(forecast[key_columns].itertuples(index=False)) == sorted(
        test_periods[key_columns].itertuples(index=False)
    )
    assert brute_force_auc(forecast.default_probability, forecast.default_next3) >= 0.85
    assert forecast.default_probability.mean() == pytest.approx(
        test_periods.default_next3.mean(), abs=0.02
    )


def test_backtest_trains_only_on_labels_known_before_each_quarter(results, periods):
    report = results[forecasts.walk_forward_backtest]
    quarters = pd.PeriodIndex(periods.period_end_date, freq="Q")
    assert sorted(report.quarter_start) == list(forecasts.BACKTEST_QUARTERS)
    for row in report.itertuples():
        test_periods = periods[quarters == pd.Period(row.quarter_start, freq="Q")]
        assert row.train_rows == (periods.horizon_end < row.quarter_start).sum()
        assert (row.test_rows, row.test_positives) == (
            len(test_periods),
            test_periods.default_next3.sum(),
        )
        assert row.auc >= 0.8


def test_scorecard_converges(results, periods):
    ratios = (
        results[forecasts.default_odds_ratios].set_index("term").odds_ratio.to_dict()
    )
    gradient = scorecard_gradient(
        periods, scorecard.SCORECARD_PREDICTORS, "default_next3", ratios
    )
    assert gradient == pytest.approx(0, abs=1e-10)


def test_edge_case_data_drops_no_holdout_facilities(spark, awkward_dir):
    holdout = (
        get_expected_result("labelled_features", awkward_dir)
        .to_pandas()
        .query("split == 'test'")
    )
    queries = [models.score_facilities, models.logistic_regression]
    for scored in map_concurrently(
        spark, lambda query: query(spark, awkward_dir).toArrow().to_pandas(), queries
    ):
        assert sorted(scored.facility_id) == sorted(holdout.facility_id)
        assert scored.risk_score.between(0, 1).all()


def test_selected_model_is_saved_and_meets_min_holdout_auc(spark, medium_dir, tmp_path):
    rows = models.select_model(spark, medium_dir, str(tmp_path)).collect()
    (selected,) = [row for row in rows if row.selected]
    assert {row.candidate for row in rows} == {
        "forest_4",
        "forest_6",
        "forest_8",
        "regression",
    }
    assert (
        selected.validation_auc == max(row.validation_auc for row in rows)
        and selected.test_auc > 0.8
    )
    assert (tmp_path / "model" / "metadata").is_dir()


def test_empty_input_selects_first_candidate(spark, empty_dir):
    first, *others = sorted(models.select_model(spark, empty_dir).collect())
    assert first == ("forest_4", 0, 0, 0, None, True, None) and not any(
        row.selected for row in others
    )
