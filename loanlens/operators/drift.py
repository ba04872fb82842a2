"""Quarterly distribution drift against a baseline, measured by the population stability index (PSI).

Values are binned into ten bands at the baseline's deciles. PSI sums ``(q - b) * ln(q / b)`` over the bands, where
``q`` is the quarter's share and ``b`` the baseline's. A PSI above 0.25 is commonly considered a large shift.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import quarter_start
from loanlens.functions.numeric import count_true, finite_or_null
from loanlens.operators.running import running_totals
from loanlens.workspace import checkpoint, stage

NUM_BANDS = 10
# Added to every band's count, so that an empty band has a finite logarithm.
PSEUDO_COUNT = 0.5


def compute_score_psi(scores: DataFrame, baseline_year: int) -> DataFrame:
    """Compute the PSI of ``risk_score`` per ``score_date`` quarter using exact deciles; null without a baseline."""
    scores = checkpoint(
        scores.select(quarter_start("score_date").alias("quarter_start"), "risk_score")
    )
    edges, baseline_counts = _exact_bands(
        scores.where(F.year("quarter_start") == baseline_year)
    )
    counts = [F.count_if(F.col("band") == band) for band in range(NUM_BANDS)]
    psi = (
        _index(counts, F.count("*"), baseline_counts, sum(baseline_counts))
        if edges
        else F.lit(None)
    )
    return (
        scores.withColumn("band", _band("risk_score", edges))
        .groupBy("quarter_start")
        .agg(F.count("*").alias("score_count"), psi.cast("double").alias("psi"))
    )


def compute_predictor_psi(
    periods: DataFrame, predictors: Sequence[str], baseline_year: int
) -> DataFrame:
    """Compute each numeric predictor's PSI per ``period_end_date`` quarter; null if it or the baseline has no values.

    Deciles are approximate, which avoids sorting the history by value. Null and non-finite values are excluded and
    counted as ``missing_rows``. Bands that are empty in both distributions, e.g. between tied deciles, are skipped.
    """
    finite_columns = [
        finite_or_null(predictor).alias(predictor) for predictor in predictors
    ]
    predictor_values = stage(
        periods.select(
            quarter_start("period_end_date").alias("quarter_start"), *finite_columns
        )
    )
    in_baseline = F.year("quarter_start") == baseline_year
    probabilities = [edge_no / NUM_BANDS for edge_no in range(1, NUM_BANDS)]
    deciles = (
        predictor_values.where(in_baseline)
        .agg(*[F.percentile_approx(name, probabilities) for name in predictors])
        .first()
    )

    band_columns = [
        F.when(F.isnotnull(name), _band(name, edges or [])).alias(name)
        for name, edges in zip(predictors, deciles)
    ]
    band_conditions = {
        f"band_{band}": F.col("band") == band for band in range(NUM_BANDS)
    }
    total_conditions = {
        "used_rows": F.isnotnull("band"),
        "missing_rows": F.isnull("band"),
    }
    quarterly_counts = (
        predictor_values.select("quarter_start", *band_columns)
        .unpivot("quarter_start", list(predictors), "predictor", "band")
        .groupBy("predictor", "quarter_start")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in (band_conditions | total_conditions).items()
            ]
        )
    )
    *baseline_counts, baseline_total = (
        F.sum(F.when(in_baseline, F.col(name))).over(Window.partitionBy("predictor"))
        for name in (*band_conditions, "used_rows")
    )
    count_pairs = [
        F.struct(F.col(name).alias("now"), count.alias("then"))
        for name, count in zip(band_conditions, baseline_counts)
    ]
    non_empty_bands = F.filter(
        F.array(*count_pairs), lambda band: band["now"] + band["then"] > 0
    )

    def add_psi_term(acc: Column, band: Column) -> Column:
        total_columns = {"now": "used_rows", "then": "baseline_rows"}
        return acc + _psi_term(
            *(
                _smoothed_share(band[field], F.col(total), F.size("bands"))
                for field, total in total_columns.items()
            )
        )

    psi = F.when(
        F.expr("used_rows > 0 AND baseline_rows > 0"),
        F.aggregate("bands", F.lit(0.0), add_psi_term),
    )
    counts_with_baseline = quarterly_counts.withColumns(
        {"bands": non_empty_bands, "baseline_rows": baseline_total}
    )
    return counts_with_baseline.select(
        "predictor", "quarter_start", *total_conditions, psi.alias("psi")
    )


def _exact_bands(baseline: DataFrame) -> tuple[list[float], list[int]]:
    """Return the baseline's nine decile edges and ten band counts. Only the edge rows are collected to the driver."""
    ranked = running_totals(
        baseline.groupBy("risk_score").count(), [], ["risk_score"], ["count"]
    )
    target_rank = F.expr(f"(edge_no * total_count + {NUM_BANDS - 1}) div {NUM_BANDS}")
    edge_rows = sorted(
        ranked.withColumn(
            "edge_no", F.explode(F.sequence(F.lit(1), F.lit(NUM_BANDS - 1)))
        )
        .where(
            target_rank.between(
                F.col("running_count") - F.col("count") + 1, F.col("running_count")
            )
        )
        .select("risk_score", "running_count", "total_count")
        .collect()
    )
    if not edge_rows:
        return [], []
    cumulative_counts = [
        0,
        *(row.running_count for row in edge_rows),
        edge_rows[0].total_count,
    ]
    return [row.risk_score for row in edge_rows], [
        upper - lower for lower, upper in zip(cumulative_counts, cumulative_counts[1:])
    ]


def _band(column: str, edges: Sequence[float]) -> Column:
    return count_true([F.col(column) > edge for edge in edges])


def _index(
    counts: Sequence[Column],
    total: Column,
    baseline_counts: Sequence[Column | int],
    baseline_total: Column | int,
) -> Column:
    shares = [
        (_smoothed_share(actual, total), _smoothed_share(expected, baseline_total))
        for actual, expected in zip(counts, baseline_counts)
    ]
    return reduce(operator.add, [_psi_term(*pair) for pair in shares])


def _psi_term(share: Column, baseline_share: Column | float) -> Column:
    return (share - baseline_share) * F.log(share / baseline_share)


def _smoothed_share(
    count: Column | int, total: Column | int, num_bands: Column | int = NUM_BANDS
) -> Column | float:
    return (count + PSEUDO_COUNT) / (total + PSEUDO_COUNT * num_bands)
