"""Compare tail loss estimates with the exact loss distribution, which is tractable for small portfolios."""

from statistics import NormalDist

import numpy as np
import pytest

from loanlens.operators.tail_risk import estimate_tail_losses
from loanlens.plans.scores import credit_value_at_risk
from tests.books import INF, make_df
from tests.compare import get_expected_result

SCHEMA = "borrower_id string, default_probability double, loss_on_default double"
NORMAL = NormalDist()


def exact_distribution(facilities: list[tuple]) -> np.ndarray:
    """Return the probability of each integer loss, convolving borrower losses at each systematic factor value."""
    size = int(sum(loss for *_, loss in facilities)) + 1
    borrowers = {}
    for borrower_id, default_prob, loss in sorted(facilities, key=lambda row: -row[1]):
        borrowers.setdefault(borrower_id, []).append(
            (NORMAL.inv_cdf(default_prob), int(loss))
        )
    pmf = np.zeros(size)
    for systematic_factor in np.arange(-6, 6, 0.1):
        conditional_pmf = np.eye(1, size)[0]
        for threshold_losses in borrowers.values():
            default_probs = [
                1,
                *(
                    NORMAL.cdf((threshold - 0.2**0.5 * systematic_factor) / 0.8**0.5)
                    for threshold, _ in threshold_losses
                ),
                0,
            ]
            cumulative_losses = np.cumsum([0, *(loss for _, loss in threshold_losses)])
            conditional_pmf = sum(
                prob * np.roll(conditional_pmf, loss)
                for prob, loss in zip(-np.diff(default_probs), cumulative_losses)
            )
        pmf += 0.1 * NORMAL.pdf(systematic_factor) * conditional_pmf
    return pmf


@pytest.mark.parametrize(
    ("count", "large_borrowers"), [(6, 2000), (600, 2000), (600, 5)]
)
def test_estimates_approximate_exact_tail_with_one_dominant_borrower(
    spark, count, large_borrowers
):
    rng = np.random.default_rng(count)
    borrower_ids = [f"B{i // 2 * (i % 3 > 0)}" for i in range(count)]
    facilities = [
        (borrower_id, rng.random() ** 4 / 5 + 1e-4, float(rng.integers(1, 12)))
        for borrower_id in borrower_ids
    ]
    exceedance_probs = 1 - np.cumsum(exact_distribution(facilities))
    for row in estimate_tail_losses(
        make_df(spark, SCHEMA, facilities), large_borrowers=large_borrowers
    ).collect():
        tail_prob = 1 / row.one_in
        lower_bound, exact_var, upper_bound = (
            np.argmax(exceedance_probs <= factor * tail_prob)
            for factor in (1.1, 1, 0.9)
        )
        assert row.mean_loss == pytest.approx(
            sum(default_prob * loss for _, default_prob, loss in facilities)
        )
        assert 0.99 * lower_bound <= row.value_at_risk <= 1.01 * upper_bound
        assert row.expected_shortfall == pytest.approx(
            exact_var + exceedance_probs[exact_var:].sum() / tail_prob, rel=0.025
        )


def test_borrower_facilities_default_together_and_pd_zero_or_one_is_deterministic(
    spark,
):
    facilities = [
        ("B", 0.02, 100.0),
        ("B", 0.02, 50.0),
        ("C", 1.0, 7.0),
        ("D", 0.0, 900.0),
        ("E", None, 900.0),
    ]
    rows = sorted(estimate_tail_losses(make_df(spark, SCHEMA, facilities)).collect())
    assert [row[:4] for row in rows] == [
        (20, 5, 10, 7),
        (100, 5, 10, 157),
        (1000, 5, 10, 157),
    ]
    assert [row.expected_shortfall for row in rows] == pytest.approx(
        [7 + 150 * 0.02 * 20, 157, 157], rel=0.03
    )


@pytest.mark.parametrize(("facilities", "loss"), [([], 0), ([("B", 0.5, INF)], INF)])
def test_empty_portfolio_has_zero_loss_and_infinite_loss_propagates(
    spark, facilities, loss
):
    assert {
        row[2:]
        for row in estimate_tail_losses(make_df(spark, SCHEMA, facilities)).collect()
    } == {(loss, loss, loss)}


def test_sample_portfolio_tail_losses_exceed_expected_loss(spark, small_dir):
    rows = sorted(credit_value_at_risk(spark, small_dir).collect())
    expected_losses = get_expected_result("expected_loss", small_dir)
    totals = expected_losses.to_pandas()[["facility_count", "expected_loss"]].sum()
    assert all(
        row[1:3] == pytest.approx(tuple(totals)) and row[2] < row[3] < row[4]
        for row in rows
    )
    assert rows[0].value_at_risk < rows[1].value_at_risk < rows[2].value_at_risk
