"""Credit bureau scores: point-in-time joins to the loan book, score band migration and backtesting against defaults."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.numeric import count_true
from loanlens.operators.features import get_pre_default_periods, with_proxy_label
from loanlens.operators.joins import join_as_of
from loanlens.operators.reports import SCORE_COLUMNS

# A score's band is the number of edges less than or equal to it.
BAND_EDGES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)
NO_SCORE_BAND = -1


def usable_scores(bureau_scores: DataFrame) -> DataFrame:
    """Return the highest score between 0 and 1 for each facility and date, as ``risk_score``."""
    return (
        bureau_scores.where(
            "facility_id IS NOT NULL AND score_date IS NOT NULL AND bureau_score BETWEEN 0 AND 1"
        )
        .groupBy("facility_id", "score_date")
        .agg(F.max("bureau_score").alias("risk_score"))
    )


def with_latest_known_score(features: DataFrame, bureau_scores: DataFrame) -> DataFrame:
    """Add the latest ``risk_score`` and its ``score_date`` as of each feature row's date, or null if there is none.

    Each score is valid until the facility's next one. The feature table has one row per facility, so the join
    evaluates each score once and does not fan out.
    """
    score_intervals = _with_next_score(usable_scores(bureau_scores)).withColumnRenamed(
        "facility_id", "scored_id"
    )
    range_condition = "score_date <= period_end_date AND (next_date IS NULL OR period_end_date < next_date)"
    scored = features.join(
        score_intervals,
        F.expr(f"facility_id = scored_id AND {range_condition}"),
        "left",
    )
    return scored.selectExpr(*features.columns, "risk_score", "score_date")


def with_score_at_period(periods: DataFrame, bureau_scores: DataFrame) -> DataFrame:
    """Like ``with_latest_known_score``, but for many periods per facility. Uses an as-of join to avoid fan-out."""
    return join_as_of(
        periods,
        usable_scores(bureau_scores),
        "facility_id",
        "period_end_date",
        "score_date",
    )


def get_scored_facilities(features: DataFrame, bureau_scores: DataFrame) -> DataFrame:
    """Return the facilities scored on or before their snapshot date, with their label and latest score at that date."""
    scored = with_latest_known_score(with_proxy_label(features), bureau_scores).where(
        "score_date IS NOT NULL"
    )
    return scored.selectExpr(*SCORE_COLUMNS, "score_date", "outstanding_exposure")


def score_band_migration(
    bureau_scores: DataFrame, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Compute score band transitions between consecutive bureau reports. Facilities are not validated."""
    transitions = (
        _with_next_score(usable_scores(bureau_scores))
        .where("next_date IS NOT NULL")
        .groupBy(
            _band("risk_score", edges).alias("from_band"),
            _band("next_score", edges).alias("to_band"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(F.datediff("next_date", "score_date")).alias("avg_days"),
        )
    )
    return transitions.withColumn(
        "migration_rate",
        F.col("moves") / F.sum("moves").over(Window.partitionBy("from_band")),
    )


def backtest(
    positions: DataFrame, bureau_scores: DataFrame, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Compute subsequent defaults, mean score and Brier score, grouped by the score band as of each period."""
    outcomes = get_pre_default_periods(positions).select(
        "facility_id", "period_end_date", "default_next3"
    )
    scored = with_score_at_period(outcomes, bureau_scores)
    band = F.coalesce(_band("risk_score", edges), F.lit(NO_SCORE_BAND))
    error = F.col("risk_score") - F.col("default_next3")
    return scored.groupBy(band.alias("score_band")).agg(
        F.count("*").alias("row_count"),
        F.sum("default_next3").alias("defaults"),
        F.avg("default_next3").alias("default_rate"),
        F.avg("risk_score").alias("avg_score"),
        F.avg(error * error).alias("brier"),
    )


def _with_next_score(scores: DataFrame) -> DataFrame:
    """Add the next score and date. ``usable_scores`` keeps one row per facility and day, which bounds the window."""
    window = Window.partitionBy("facility_id").orderBy("score_date")
    lead_columns = {
        "next_date": F.lead("score_date").over(window),
        "next_score": F.lead("risk_score").over(window),
    }
    return scores.withColumns(lead_columns)


def _band(score_column: str, edges: Sequence[float]) -> Column:
    return count_true([F.col(score_column) >= edge for edge in edges])
