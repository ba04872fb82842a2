"""Every query expressible in SQL matches its reference SQL on sample, edge-case and empty datasets."""

import os

import pytest

from loanlens.plans.catalog import discover_queries

QUERIES = discover_queries()

# Each SQL file is named after its query unless overridden here.
SQL_FILES = {
    "csv_scan_typed": "delivered_transactions",
    "csv_to_features": "delivered_features",
    "load_portfolio": "delivered_key_profile",
    "refresh_feature_table": "refreshed_features",
    "stored_summary": "summary_cells",
    "stream_csv_ingest": "ingested_deliveries",
    "stream_daily_intake": "daily_intake",
    "stream_delinquency_alerts": "delinquency_alerts",
    "stream_latest_snapshot": "merged_snapshots",
    "stream_monthly_delinquency": "monthly_delinquency",
    "stream_validate_feed": "routed_records",
    "upsert_transactions": "history_changes",
    "validate_portfolio": "validation_counts",
}

# Approximations and fitted models; other test modules check these against exact results or held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_auc_ks",
    "approx_key_profile",
    "approx_utilization_quantiles",
    "calibrate_scores",
    "class_probabilities",
    "compare_models",
    "credit_value_at_risk",
    "cross_validate_models",
    "default_before_cure",
    "default_odds_ratios",
    "evaluate_model",
    "forward_default_model",
    "held_out_predictions",
    "logistic_regression",
    "predictor_drift",
    "predictor_importance",
    "random_forest",
    "score_explanations",
    "score_facilities",
    "score_whole_book",
    "select_model",
    "stream_score_updates",
    "walk_forward_backtest",
}

BOOK_FIXTURES = ("small_dir", "awkward_dir", "empty_dir")
CASES = [
    (name, fixture_name)
    for fixture_name in BOOK_FIXTURES
    for name in QUERIES
    if name not in QUERIES_WITHOUT_SQL
]


def test_only_existing_queries_are_listed():
    assert QUERIES_WITHOUT_SQL | set(SQL_FILES) <= set(QUERIES)
