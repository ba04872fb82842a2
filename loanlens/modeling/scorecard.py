"""A small logistic regression scorecard with interpretable coefficients.

It is fitted by Newton's method, with one Spark aggregation per step. With a few predictors this converges to machine
precision in under ten passes over the data, whereas a quasi-Newton solver needs dozens.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.numeric import finite_or_null
from loanlens.operators.frames import create_literal_df
from loanlens.workspace import stage

SCORECARD_PREDICTORS = (
    "years_in_business",
    "vintage_months",
    "utilization_ratio",
    "rolled_worse_3mo",
    "days_past_due",
)
L2_PENALTY = 0.0005
STEP_TOLERANCE = 1e-6
MAX_PASSES = 200


class Objective(NamedTuple):
    """The regularized loss, gradient and Hessian at a given set of coefficients."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def odds_ratios(
    df: DataFrame,
    predictors: Sequence[str] = SCORECARD_PREDICTORS,
    label_col: str = "default_next3",
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Return the odds ratio for label 1 per one standard deviation increase in each predictor.

    The model minimizes mean log loss plus ``penalty`` times the sum of squared weights; the intercept is not penalized.
    Rows with a null or non-finite predictor are dropped. The ratios are null unless both classes remain.
    """
    finite_cols = [
        finite_or_null(column).alias(column) for column in (*predictors, label_col)
    ]
    valid_df = stage(df.select(finite_cols).dropna())
    moments = [
        F.struct(
            F.avg(column), F.when(F.min(column) < F.max(column), F.stddev_pop(column))
        ).alias(column)
        for column in valid_df.columns
    ]
    row_count, *predictor_stats, (positive_rate, label_stddev) = valid_df.agg(
        F.count("*"), *moments
    ).first()

    ratios = [None] * (len(predictors) + 1)
    if label_stddev:
        standardized = [
            (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
            for column, (mean, stddev) in zip(predictors, predictor_stats)
        ]
        terms = [
            term.alias(f"x{position}")
            for position, term in enumerate([F.lit(1.0), *standardized])
        ]
        init_weights = np.array(
            [np.log(positive_rate / (1 - positive_rate))] + [0.0] * len(predictors)
        )
        ratios = np.exp(
            _minimize(
                valid_df.select(*terms, F.col(label_col).alias("y")),
                init_weights,
                penalty,
            )
        ).tolist()

    report = [
        {"term": term, "odds_ratio": ratio}
        for term, ratio in zip(("intercept", *predictors), ratios)
    ]
    return create_literal_df(df.sparkSession, report).select(
        "term",
        F.col("odds_ratio").cast("double"),
        F.lit(row_count).cast("long").alias("row_count"),
    )


def _minimize(design_df: DataFrame, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Run Newton's method with step halving. Convergence is quadratic, so the final step leaves negligible error."""
    best = _evaluate_objective(design_df, weights, penalty)
    step = np.linalg.solve(best.hessian, -best.gradient)
    for _ in range(MAX_PASSES):
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights + step
        trial = _evaluate_objective(design_df, weights + step, penalty)
        if trial.loss <= best.loss:
            weights, best = weights + step, trial
            step = np.linalg.solve(best.hessian, -best.gradient)
        else:
            step = step / 2
    raise ArithmeticError(f"the scorecard did not converge in {MAX_PASSES} passes")


def _evaluate_objective(
    design_df: DataFrame, weights: np.ndarray, penalty: float
) -> Objective:
    n_weights = len(weights)
    upper_indices = np.triu_indices(n_weights)
    margin = " + ".join(
        f"x{position} * double('{weight!r}')"
        for position, weight in enumerate(weights.tolist())
    )
    loss, *derivatives = (
        design_df.selectExpr("*", f"{margin} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS p")
        .selectExpr(
            "avg(log1p(exp(-abs(margin))) + greatest(margin, 0) - y * margin)",
            *[f"avg((p - y) * x{row})" for row in range(n_weights)],
            *[
                f"avg(p * (1 - p) * x{row} * x{column})"
                for row, column in zip(*upper_indices)
            ],
        )
        .first()
    )
    hessian = np.zeros((n_weights, n_weights))
    hessian[upper_indices] = hessian.T[upper_indices] = derivatives[n_weights:]
    penalties = np.array([0.0] + [penalty] * (n_weights - 1))
    return Objective(
        loss=loss + penalties @ weights**2,
        gradient=np.array(derivatives[:n_weights]) + 2 * penalties * weights,
        hessian=hessian + np.diag(2 * penalties),
    )
