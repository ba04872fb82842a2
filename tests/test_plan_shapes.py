"""Scalability checks on physical plans. Automatic broadcast joins are disabled to simulate a large loan book."""

import pytest

from loanlens.plans import features, payments, portfolio, quality, scores
from loanlens.plans.common import load_features
from tests.plans import get_output_columns, get_executed_plan, find_operators

HISTORY_QUERIES = [
    load_features,
    quality.valid_transactions,
    quality.facility_reconciliation,
    features.rolling_features,
    features.latest_snapshot,
    features.month_end_positions,
    features.forward_default_label,
    features.history_gaps,
    features.delinquency_spells,
    payments.dpd_from_payments,
    payments.exposure_roll_forward,
    payments.schedule_reconciliation,
    portfolio.portfolio_kpis,
    portfolio.roll_rate_matrix,
    portfolio.vintage_curves,
    portfolio.delinquency_trend,
    scores.tier_breakdown,
]


@pytest.mark.parametrize("query", HISTORY_QUERIES, ids=lambda query: query.__name__)
def test_history_is_shuffled_once_without_python_udfs(large_cluster, small_dir, query):
    plan = get_executed_plan(query(large_cluster, small_dir))
    history_shuffles = [
        shuffle
        for shuffle in find_operators(plan, "Exchange")
        if "period_end_date" in get_output_columns(shuffle)
    ]
    # Rows for the hot facility key are shuffled separately, after each task pre-aggregates them to one row per day.
    assert sorted(shuffle.child().nodeName() for shuffle in history_shuffles) == [
        "SortAggregate",
        "Union",
    ]
    assert all(
        window.partitionSpec().nonEmpty() for window in find_operators(plan, "Window")
    )
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    ):
        assert not find_operators(plan, forbidden_operator)


def test_load_features_does_not_force_broadcast(large_cluster, small_dir):
    assert not find_operators(
        get_executed_plan(load_features(large_cluster, small_dir)), "BroadcastExchange"
    )


def test_watchlist_applies_partial_limit_before_shuffle(large_cluster, small_dir):
    limits = find_operators(
        get_executed_plan(scores.watchlist(large_cluster, small_dir)),
        "WindowGroupLimit",
    )
    assert "Partial" in {limit.mode().toString() for limit in limits}


def test_payment_schedule_does_not_scan_history(large_cluster, small_dir):
    scans = find_operators(
        get_executed_plan(payments.payment_schedule(large_cluster, small_dir)), "Scan"
    )
    assert scans and not any(
        "period_end_date" in get_output_columns(scan) for scan in scans
    )
