"""Markov chain model of each tier's roll rates between delinquency buckets.

The input comes from ``delinquency.count_bucket_transitions``, which aggregates the history to at most 30 rows per tier.
Only the 5x5 matrix algebra on those rows runs in NumPy. A bucket with no observed outgoing transitions is absorbing.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from loanlens.functions.credit import bucket_names

BUCKETS = bucket_names()
PROJECTION_PERIODS = 12


def project_bucket_counts(
    transitions: DataFrame, periods: int = PROJECTION_PERIODS
) -> DataFrame:
    """Project the expected facility count per tier and bucket, from today (0 periods ahead) to ``periods`` ahead."""

    def solve(transition_matrix: np.ndarray, bucket_counts: np.ndarray) -> list[tuple]:
        rows = []
        for periods_ahead in range(periods + 1):
            rows += [
                (periods_ahead, bucket, expected)
                for bucket, expected in zip(BUCKETS, bucket_counts)
            ]
            bucket_counts = bucket_counts @ transition_matrix
        return rows

    return _solve_per_tier(
        transitions,
        solve,
        "periods_ahead int, dpd_bucket string, expected_facilities double",
    )


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute default and cure probabilities per tier and delinquent bucket.

    Default means reaching the worst bucket before Current, and cure is the reverse. Both are exact over an unlimited
    horizon. Delinquent buckets are eliminated one at a time by redistributing their incoming probability over their
    outgoing transitions (Grassmann, Taksar and Heyman, 1985). Unlike matrix inversion, this also works when some
    buckets form a closed class; paths that enter it count toward neither outcome.
    """

    def solve(transition_matrix: np.ndarray, _: np.ndarray) -> list[tuple]:
        cured, *delinquent, defaulted, sink = range(len(BUCKETS) + 1)
        probs = np.pad(transition_matrix, ((0, 0), (0, 1)))
        for bucket in delinquent:
            probs[bucket, bucket] = 0.0
            if not probs[bucket].any():
                probs[bucket, sink] = 1.0
            probs[bucket] /= probs[bucket].sum()
            probs += np.outer(probs[:, bucket], probs[bucket])
            probs[:, bucket] = 0.0
        probs /= probs.sum(axis=1, keepdims=True)
        return [
            (BUCKETS[bucket], probs[bucket, defaulted], probs[bucket, cured])
            for bucket in delinquent
        ]

    schema = "from_bucket string, default_probability double, cure_probability double"
    return _solve_per_tier(transitions.where("to_bucket IS NOT NULL"), solve, schema)


def _solve_per_tier(
    transitions: DataFrame,
    solve: Callable[[np.ndarray, np.ndarray], list[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``solve`` with each tier's transition matrix and its latest facility count per bucket."""

    def solve_tier(tier_pdf: pd.DataFrame) -> pd.DataFrame:
        transition_counts = np.zeros((len(BUCKETS), len(BUCKETS)))
        bucket_counts = np.zeros(len(BUCKETS))
        for cell in tier_pdf.itertuples():
            if pd.isna(cell.to_bucket):
                bucket_counts[BUCKETS.index(cell.from_bucket)] = cell.moves
            else:
                transition_counts[
                    BUCKETS.index(cell.from_bucket), BUCKETS.index(cell.to_bucket)
                ] = cell.moves
        transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        return pd.DataFrame(
            [
                (tier_pdf.risk_tier.iloc[0], *row)
                for row in solve(transition_matrix, bucket_counts)
            ]
        )

    return transitions.groupBy("risk_tier").applyInPandas(
        solve_tier, f"risk_tier string, {schema}"
    )
