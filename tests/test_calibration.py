"""Calibrated probabilities match an isotonic regression fitted on historical outcomes."""

import numpy as np
import pandas as pd
import pytest

from loanlens.modeling.calibration import with_calibrated_probability
from loanlens.plans.forecasts import TRAINING_CUTOFF, calibrate_scores
from loanlens.plans.sql import build_statement
from tests.books import make_df
from tests.compare import run_sql

SCHEMA = "score double, label int"


def brute_force_isotonic(
    scores: pd.Series, labels: pd.Series
) -> tuple[np.ndarray, list[float]]:
    """Return the distinct scores and their isotonic fit, using the max-min formula over interval means."""
    totals = labels.groupby(scores).agg(["sum", "count"])
    cum_positives, cum_counts = (
        np.append(0, totals[column].cumsum()) for column in totals
    )

    def compute_fitted_value(i: int) -> float:
        return (
            (
                (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
                / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
            )
            .min(axis=1)
            .max()
        )

    return totals.index.to_numpy(), [
        compute_fitted_value(i) for i in range(len(totals))
    ]


def test_pools_adjacent_violators_and_interpolates_or_clips_unseen_scores(spark):
    train_df = make_df(
        spark,
        SCHEMA,
        [
            (0.1, 0),
            (0.2, 1),
            (0.3, 0),
            (0.3, 0),
            (0.3, 0),
            (0.5, 1),
            (0.5, 0),
            (None, 1),
        ],
    )
    expected = {
        -0.0: 0,
        0.1: 0,
        0.15: 0.125,
        0.25: 0.25,
        0.4: 0.375,
        0.5: 0.5,
        1.0: 0.5,
        None: None,
    }
    test_df = make_df(spark, SCHEMA, [(score, 1) for score in expected])
    actual = with_calibrated_probability(test_df, train_df, "score", "label").collect()
    assert {row.score: row.default_probability for row in actual} == pytest.approx(
        expected
    )
    uncalibrated_df = with_calibrated_probability(
        test_df, train_df.where("score IS NULL"), "score", "label"
    )
    assert {row.default_probability for row in uncalibrated_df.collect()} == {None}


@pytest.mark.parametrize("book", ["small_dir", "awkward_dir"])
def test_calibrates_later_periods_using_fit_from_training_periods(request, spark, book):
    data_dir = request.getfixturevalue(book)
    key_columns = ["facility_id", "period_end_date"]
    scored_sql = f"""
        SELECT p.*, risk_score FROM ({build_statement("forward_default_label")}) p
        ASOF LEFT JOIN ({build_statement("usable_scores")}) s
            ON p.facility_id = s.facility_id AND period_end_date >= score_date
        WHERE days_past_due < 90
    """
    scored_df = run_sql(scored_sql, data_dir).to_pandas().sort_values(key_columns)
    train_df = scored_df[scored_df.horizon_end <= TRAINING_CUTOFF]
    test_df = scored_df[scored_df.period_end_date > TRAINING_CUTOFF]
    actual = calibrate_scores(spark, data_dir).toPandas().sort_values(key_columns)
    assert (
        actual[[*key_columns, "default_next3"]].values.tolist()
        == test_df[[*key_columns, "default_next3"]].values.tolist()
    )
    expected = np.interp(
        test_df.risk_score,
        *brute_force_isotonic(train_df.risk_score, train_df.default_next3),
    )
    assert actual.default_probability.to_numpy() == pytest.approx(expected, nan_ok=True)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert calibrate_scores(spark, empty_dir).isEmpty()
