"""Portfolio tail loss under the one-factor Gaussian model of correlated defaults (Vasicek, 2002).

A borrower's latent asset value is a standard normal combination of a systematic and an idiosyncratic factor. Each of
its facilities defaults when that value falls below the facility's default threshold. Borrowers are conditionally
independent given the systematic factor, so only the largest are simulated individually. The rest are approximated by
the conditional mean and variance of their total loss, aggregated in a single pass over the loan book.
"""

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.modeling.splits import SEED
from loanlens.workspace import staging

CORRELATION = 0.2
RETURN_PERIODS = (20, 100, 1000)

LARGE_BORROWERS = 2_000
SCENARIOS, SCENARIOS_PER_TASK = 200_000, 25_000
# Importance sampling: center the systematic factor on this downturn and reweight, so far more scenarios hit the tail.
SYSTEMATIC_FACTOR_SHIFT = -1.0

# Default thresholds are rounded to this grid, which bounds the loss steps per borrower regardless of facility count.
THRESHOLDS = np.linspace(-7, 7, 1401)
SYSTEMATIC_FACTOR_GRID = np.linspace(-6, 4, 101)

SCHEMA = "one_in int, facility_count long, mean_loss double, value_at_risk double, expected_shortfall double"


def estimate_tail_losses(
    facilities: DataFrame,
    return_periods: Sequence[int] = RETURN_PERIODS,
    correlation: float = CORRELATION,
    large_borrowers: int = LARGE_BORROWERS,
) -> DataFrame:
    """Estimate value at risk and expected shortfall for each return period, given in years.

    ``facilities`` must have ``borrower_id``, ``default_probability`` and ``loss_on_default``. Rows with a null
    probability are counted but add no loss. ``mean_loss`` is exact; if it is not finite, both estimates equal it.
    """
    spark = facilities.sparkSession
    default_prob = F.col("default_probability")
    loss = F.col("loss_on_default")
    with staging(spark) as materialize:
        staged_df = materialize(facilities.select("borrower_id", default_prob, loss))
        totals = staged_df.agg(
            F.count("*"),
            F.sum(default_prob * loss),
            F.sum(F.when(default_prob == 1, loss)),
        ).first()
        count = totals[0]
        mean_loss = totals[1] or 0.0
        certain_loss = totals[2] or 0.0
        if not math.isfinite(mean_loss):
            return spark.createDataFrame(
                [
                    (period, count, mean_loss, mean_loss, mean_loss)
                    for period in return_periods
                ],
                SCHEMA,
            )

        borrowers = materialize(
            _compute_loss_steps(
                staged_df.where((default_prob > 0) & (default_prob < 1) & (loss > 0))
            )
        )
        top_borrowers = borrowers.orderBy(F.desc("worst_loss"), "borrower_id").limit(
            large_borrowers
        )
        other_borrowers = borrowers.join(
            F.broadcast(top_borrowers.select("borrower_id")), "borrower_id", "left_anti"
        )
        losses, weights = _simulate_losses(
            top_borrowers,
            *_compute_conditional_moments(other_borrowers, correlation),
            correlation,
        )

    report = [
        (
            period,
            count,
            mean_loss,
            *_compute_tail_metrics(losses + certain_loss, weights, 1 / period),
        )
        for period in return_periods
    ]
    return spark.createDataFrame(report, SCHEMA)


def _compute_loss_steps(facilities: DataFrame) -> DataFrame:
    """Aggregate each borrower's loss by default threshold, ordered from the highest (first breached) to the lowest."""
    bin_edges = [
        0.0,
        *_normal_cdf((THRESHOLDS[:-1] + THRESHOLDS[1:]) / 2).tolist(),
        1.0,
    ]
    return (
        Bucketizer(splits=bin_edges, inputCol="default_probability", outputCol="level")
        .transform(facilities)
        .groupBy("borrower_id", F.col("level").cast("int").alias("level"))
        .agg(F.sum("loss_on_default").alias("loss"))
        .groupBy("borrower_id")
        .agg(
            F.sum("loss").alias("worst_loss"),
            F.sort_array(F.collect_list(F.struct("level", "loss")), asc=False).alias(
                "steps"
            ),
        )
    )


def _compute_conditional_moments(
    borrowers: DataFrame, correlation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of the borrowers' total loss at each point of ``SYSTEMATIC_FACTOR_GRID``."""
    conditional_probs = _normal_cdf(
        (THRESHOLDS - math.sqrt(correlation) * SYSTEMATIC_FACTOR_GRID[:, None])
        / math.sqrt(1 - correlation)
    )

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            borrower_indices = batch["steps"].value_parent_indices().to_numpy()
            levels, losses = (
                field.to_numpy() for field in batch["steps"].flatten().flatten()
            )
            # Thresholds are breached in order, so each step adds loss * (loss + 2 * prior loss) to the squared loss.
            prior_losses = np.cumsum(losses) - losses
            squared_loss_deltas = losses * (
                losses
                + 2
                * (
                    prior_losses
                    - prior_losses[np.searchsorted(borrower_indices, borrower_indices)]
                )
            )
            rows = []
            for factor_index, default_probs in enumerate(conditional_probs):
                means = np.bincount(borrower_indices, losses * default_probs[levels])
                variance = squared_loss_deltas @ default_probs[levels] - means @ means
                rows.append(
                    {"economy": factor_index, "mean": means.sum(), "variance": variance}
                )
            yield pa.RecordBatch.from_pylist(rows)

    batch_moments = borrowers.select("steps").mapInArrow(
        compute_batch_moments, "economy long, mean double, variance double"
    )
    moments = np.zeros((2, len(SYSTEMATIC_FACTOR_GRID)))
    for factor_index, mean, variance in (
        batch_moments.groupBy("economy").sum("mean", "variance").collect()
    ):
        moments[:, factor_index] = mean, variance
    return moments[0], moments[1]


def _simulate_losses(
    top_borrowers: DataFrame,
    means: np.ndarray,
    variances: np.ndarray,
    correlation: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return scenario losses and probability weights, sorted by descending loss.

    The systematic factor is taken at evenly spaced quantiles rather than sampled randomly.
    """
    loss_curves = [
        (
            -THRESHOLDS[[step.level for step in row.steps]],
            np.cumsum([step.loss for step in row.steps]),
        )
        for row in sorted(top_borrowers.collect(), key=lambda row: row.borrower_id)
    ]

    def simulate_scenarios(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for offset in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            rng, proposal_dist = np.random.default_rng([SEED, offset]), NormalDist(
                SYSTEMATIC_FACTOR_SHIFT
            )
            systematic_factor = np.array(
                [
                    proposal_dist.inv_cdf((offset + i + 0.5) / SCENARIOS)
                    for i in range(SCENARIOS_PER_TASK)
                ]
            )

            # A scaled Poisson variable matches both moments, is non-negative, and is nearly normal at large counts.
            mean, variance = (
                np.interp(systematic_factor, SYSTEMATIC_FACTOR_GRID, moment)
                for moment in (means, variances)
            )
            scale = np.maximum(
                variance / np.maximum(mean, 1e-300), mean * 1e-15 + 1e-300
            )
            losses = scale * rng.poisson(mean / scale)

            for neg_thresholds, cumulative_losses in loss_curves:
                idiosyncratic_factor = rng.standard_normal(len(systematic_factor))
                neg_asset_value = (
                    -math.sqrt(correlation) * systematic_factor
                    - math.sqrt(1 - correlation) * idiosyncratic_factor
                )
                default_indices = np.flatnonzero(neg_asset_value > neg_thresholds[0])
                losses[default_indices] += cumulative_losses[
                    np.searchsorted(neg_thresholds, neg_asset_value[default_indices])
                    - 1
                ]
            weights = (
                np.exp(
                    SYSTEMATIC_FACTOR_SHIFT**2 / 2
                    - SYSTEMATIC_FACTOR_SHIFT * systematic_factor
                )
                / SCENARIOS
            )
            yield pa.record_batch({"loss": losses, "weight": weights})

    task_offsets = top_borrowers.sparkSession.range(
        0, SCENARIOS, SCENARIOS_PER_TASK, SCENARIOS // SCENARIOS_PER_TASK
    )
    scenarios = (
        task_offsets.mapInArrow(simulate_scenarios, "loss double, weight double")
        .toArrow()
        .sort_by([("loss", "descending")])
    )
    return scenarios["loss"].to_numpy(), scenarios["weight"].to_numpy()


def _compute_tail_metrics(
    losses: np.ndarray, weights: np.ndarray, tail_prob: float
) -> tuple[float, float]:
    value_at_risk = losses[
        min(np.searchsorted(np.cumsum(weights), tail_prob, "right"), len(losses) - 1)
    ]
    return float(value_at_risk), float(
        value_at_risk + weights @ np.maximum(losses - value_at_risk, 0) / tail_prob
    )


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc)(-values / math.sqrt(2)) / 2
