"""Queries that forecast default within three periods, trained on historical data and evaluated out of time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.modeling import training
from loanlens.modeling.calibration import with_calibrated_probability
from loanlens.modeling.encoding import NUMERIC_PREDICTORS, PREDICTORS
from loanlens.modeling.evaluation import walk_forward
from loanlens.modeling.scorecard import odds_ratios
from loanlens.modeling.splits import (
    GAP,
    describe_time_split,
    held_out_rows,
    training_rows,
    with_time_split,
)
from loanlens.operators import bureau, drift
from loanlens.operators.features import (
    build_forecast_dataset,
    build_historical_features,
)
from loanlens.plans.common import OutputWriter, load_book
from loanlens.schemas import BUREAU_SCORES, TRANSACTIONS
from loanlens.sources.book import read_table
from loanlens.workspace import stage

TRAINING_CUTOFF = date(2023, 12, 31)
BACKTEST_QUARTERS = (
    date(2023, 10, 1),
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
)


def time_based_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Write the labelled history partitioned into train, gap and test splits at the cutoff, and summarize each."""
    split_df = with_time_split(_load_forecast_dataset(spark, data_dir), cutoff)
    return describe_time_split(
        OutputWriter(spark, output_dir).table("forecast_examples", split_df, "split")
    )


def forward_default_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict default probability for each period after the cutoff, using a random forest trained on data up to it."""
    split_df = with_time_split(_load_forecast_dataset(spark, data_dir), cutoff)
    staged_df = stage(
        split_df.where(split_df["split"] != GAP).select(
            *TRANSACTIONS.key, *PREDICTORS, "default_next3", "split"
        )
    )
    model = training.fit_model(
        training_rows(staged_df), training.forest(), label="default_next3"
    )
    scored_df = training.with_score(
        model, held_out_rows(staged_df), "default_probability"
    )
    return scored_df.select(*TRANSACTIONS.key, "default_next3", "default_probability")


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, quarters: Sequence[date] = BACKTEST_QUARTERS
) -> DataFrame:
    """Retrain the default forecast model before each quarter and evaluate its ranking performance on that quarter."""
    return walk_forward(
        _load_forecast_dataset(spark, data_dir), training.forest(), quarters
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Convert the bureau score for each period after the cutoff to a default probability calibrated on earlier data."""
    outcomes = with_time_split(_load_forecast_dataset(spark, data_dir), cutoff).select(
        *TRANSACTIONS.key, "default_next3", "split"
    )
    scored_df = bureau.with_score_at_period(
        outcomes, read_table(spark, data_dir, BUREAU_SCORES)
    )
    staged_df = stage(
        scored_df.selectExpr(*outcomes.columns, "risk_score AS bureau_score")
    )
    test_df = held_out_rows(staged_df).drop("split")
    return with_calibrated_probability(
        test_df, training_rows(staged_df), "bureau_score", "default_next3"
    )


def predictor_drift(
    spark: SparkSession, data_dir: str, baseline_year: int = TRAINING_CUTOFF.year
) -> DataFrame:
    """Measure each numeric predictor's drift (PSI) from the baseline year, an early warning that needs no labels."""
    book = load_book(spark, data_dir)
    return drift.compute_predictor_psi(
        build_historical_features(book.positions, book.accounts),
        NUMERIC_PREDICTORS,
        baseline_year,
    )


def default_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default odds ratios for five predictors, from a logistic scorecard fitted on the full history."""
    return odds_ratios(_load_forecast_dataset(spark, data_dir))


def _load_forecast_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    book = load_book(spark, data_dir)
    return build_forecast_dataset(book.positions, book.accounts)
