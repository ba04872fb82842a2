"""Check reports against hand-calculated results for a small synthetic loan book."""

import math
from datetime import date, timedelta

import pytest

from loanlens.modeling.encoding import category_index
from loanlens.operators import drift
from loanlens.plans.catalog import discover_queries
from loanlens.workspace import map_concurrently
from tests.books import (
    FEED_START,
    START,
    make_arrow_table,
    make_borrower,
    make_df,
    period_date,
    position,
    make_feed_record,
    write_data_dir,
)
from tests.compare import assert_same_rows

BOOK = {
    "borrowers": [
        make_borrower("A"),
        make_borrower("B"),
        make_borrower("C", None, None),
        make_borrower("D", revenue=0.0),
    ],
    "facilities": [
        ("F1", "A", "Term", 1000.0, 0.12, START, date(2025, 3, 31), 100.0),
        ("F2", "A", "Term", 2000.0, None, START, date(2025, 4, 1), None),
        ("F3", "B", "Term", 500.0, 0.06, START, None, 900.0),
        ("F4", "C", None, 100.0, 12.5, START, date(2025, 1, 1), 0.0),
        ("F5", "D", "Term", 100.0, 0.1, START, None, None),
        ("F6", "A", "Term", 100.0, 0.1, date(2024, 12, 31), None, None),
        ("F7", "B", "Term", 100.0, 0.1, date(2025, 1, 1), None, None),
        ("F8", "a", "Term", 100.0, 0.1, START, None, None),
    ],
    # Periods 0 to 4 end on 1 January, 31 January, 1 March, 31 March and 30 April.
    "transactions": [
        *[("F1", period_date(0), 30.0, 30.0, 900.0, 0)] * 2,
        ("F1", period_date(1), 30.0, 29.99, 800.0, 30),
        ("F1", period_date(2), 30.0, None, 700.0, 60),
        ("F1", period_date(3), 30.0, 29.995, 600.0, 90),
        ("F2", period_date(0), 60.0, 60.0, 300.0, 0),
        ("F2", period_date(1), 60.0, 60.0, 250.0, None),
        ("F2", period_date(3), 60.0, 60.0, 200.0, 0),
        ("F3", period_date(0), 15.0, 15.0, 400.0, 0),
        ("F3", date(2024, 2, 1), 15.0, 15.0, 200.0, 10),
        ("F4", period_date(0), 3.0, 3.0, 0.0, 0),
        position(facility_id="F5"),
        position(facility_id="F7", exposure=-1.0),
        *[position(period, facility_id="ghost") for period in (0, 1)],
        position(facility_id=None),
    ],
    "bureau_scores": [
        *[
            ("F1", period_date(0), 0.2),
            ("F1", period_date(3), 0.5),
            ("F1", period_date(3), 0.8),
            ("F1", period_date(4), 0.9),
        ],
        *[
            ("F2", period_date(0), 0.8),
            ("F2", period_date(1), 99.0),
            ("F3", period_date(0), 0.1),
            ("F4", period_date(1), 0.01),
        ],
    ],
    "transaction_feed": [
        make_feed_record(1, 1, position(1, facility_id="F2")),
        make_feed_record(2, 2, position(facility_id="F5")),
    ],
}


def expected_grouping_values(grouping_id: int) -> list[str | None]:
    return [
        None if grouping_id & bit else value
        for bit, value in {4: "Prime", 2: "Retail", 1: "Term"}.items()
    ]


EXPECTED_FULL_RESULTS = {
    "schedule_reconciliation": [
        ("F1", 13, 4, 9, 0, 2, period_date(4)),
        ("F2", 13, 2, 11, 0, 0, period_date(1)),
        ("F3", 13, 1, 12, 1, 0, period_date(1)),
        ("F4", 13, 1, 12, 0, 0, period_date(1)),
        ("F6", 1, 0, 1, 0, 0, date(2024, 12, 31)),
        ("F7", 0, 0, 0, 0, 0, None),
    ],
    "history_gaps": [("F2", period_date(0), period_date(3), 90, 1)],
    "borrower_exposure": [
        ("A", "Prime", 2, 3000, 800, 4 / 15, 700, 90, 1),
        ("B", "Prime", 1, 500, 200, 0.4, 0, 10, 0),
        ("C", None, 1, 100, 0, 0, 0, 0, 0),
    ],
    "industry_concentration": [
        ("Retail", 2, 1000, 1, 0.68, 1),
        (None, 1, 0, 0, None, None),
    ],
    "exposure_cube": [
        *[
            (
                grouping_id,
                *expected_grouping_values(grouping_id),
                3,
                2,
                1000,
                800,
                0.105,
            )
            for grouping_id in range(7)
        ],
        *[
            (grouping_id, None, None, None, 1, 1, 0, 0, None)
            for grouping_id in range(7)
        ],
        (7, None, None, None, 4, 3, 1000, 800, 0.105),
    ],
    "maturity_ladder": [
        ("Term", date(2025, 1, 1), 1, 600, 0.6),
        ("Term", date(2025, 4, 1), 1, 200, 0.8),
        ("Term", None, 1, 200, 1),
        (None, date(2025, 1, 1), 1, 0, None),
    ],
    "delinquency_trend": [
        (date(2024, 1, 31), "Prime", 3, 1, 1500, 8 / 15, None),
        (date(2024, 2, 29), "Prime", 3, 2, 1300, 10 / 13, 8 / 15),
        (date(2024, 3, 31), "Prime", 2, 1, 800, 0.75, 10 / 13),
        (date(2024, 1, 31), None, 1, 0, 0, None, None),
    ],
    "vintage_curves": [
        (START, 0, 4, 4, 0, 0),
        (START, 1, 4, 3, 0, 0),
        (START, 2, 4, 2, 1, 0.25),
    ],
    "roll_rate_matrix": [
        ("Prime", "Current", "Current", 1, 300, 1 / 3),
        ("Prime", "Current", "1-30", 2, 1300, 2 / 3),
        ("Prime", "1-30", "31-60", 1, 800, 1),
        ("Prime", "31-60", "61-90", 1, 700, 1),
    ],
    "tier_bucket_matrix": [("Prime", 1, 1, 0, 1, 0), (None, 1, 0, 0, 0, 0)],
    "scored_book": [
        ("A", "F1", period_date(3), "Prime", "61-90", 0.6, 1, 0.8, period_date(3), 600),
        (
            "A",
            "F2",
            period_date(3),
            "Prime",
            "Current",
            0.1,
            0,
            0.8,
            period_date(0),
            200,
        ),
        (
            "B",
            "F3",
            date(2024, 2, 1),
            "Prime",
            "1-30",
            0.4,
            0,
            0.1,
            period_date(0),
            200,
        ),
    ],
    "tier_breakdown": [("Prime", 3, 1.7 / 3, 1.1 / 3, 1)],
    "portfolio_summary": [
        ("Prime", "1-30", 1, 0.1, 0.4, 1),
        ("Prime", "61-90", 1, 0.8, 0.6, 2),
        ("Prime", "Current", 1, 0.8, 0.1, 3),
    ],
    "watchlist": [
        ("Prime", 1, "F1", "A", "61-90", 0.8, 600, 480),
        ("Prime", 2, "F2", "A", "Current", 0.8, 200, 160),
        ("Prime", 3, "F3", "B", "1-30", 0.1, 200, 20),
    ],
    "cumulative_class_curve": [(0.8, 1, 1, 1, 0.5, 0.5), (0.1, 0, 1, 1, 1, 0)],
    "score_deciles": [
        (1, 1, 1, 0.8, 0.8, 1, 1, 3),
        (4, 1, 0, 0.8, 0.8, 0, 1, 0),
        (7, 1, 0, 0.1, 0.1, 0, 1, 0),
    ],
    "score_backtest": [(5, 1, 1, 1, 0.2, 0.64)],
    "score_migration": [(5, 6, 1, 90, 1), (6, 6, 1, 30, 1)],
    "expected_loss": [
        ("Prime", "defaulted", 1, 600, 0, 540, 540),
        ("Prime", "performing", 2, 400, 0, 220, 162),
        (None, "performing", 1, 0, 0, 0, None),
    ],
    "cross_defaults": [("A", "F2", "Prime", 0, 200, 1, 0.75)],
    "orphan_references": [
        ("facilities", "D", "quarantined", 1),
        ("facilities", "a", "unknown", 1),
        ("transactions", "F5", "quarantined", 1),
        ("transactions", "ghost", "unknown", 2),
        ("transactions", None, "null_id", 1),
    ],
    "facility_reconciliation": [
        *[
            ("F1", "featured", 5, 4),
            ("F2", "featured", 3, 2),
            ("F3", "featured", 2, 2),
            ("F4", "featured", 1, 1),
        ],
        *[
            ("F5", "quarantined", 1, 0),
            ("F6", "no_history", 0, 0),
            ("F7", "no_valid_history", 1, 0),
        ],
        *[("F8", "quarantined", 0, 0), ("ghost", "unknown_facility", 2, 0)],
    ],
    "quarantine_repairs": [
        ("missing_dpd", 1, 1, 0, FEED_START + timedelta(hours=1)),
        ("bad_exposure", 1, 0, 1, None),
        ("invalid_facility", 4, 0, 4, None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_data_dir(tmp_path_factory.mktemp("worked"), BOOK)
    return lambda name: discover_queries()[name](spark, data_dir)


@pytest.fixture(scope="module")
def results(spark, run):
    def collect_result(name: str) -> tuple:
        df = run(name)
        return df.schema, df.toArrow()

    return dict(
        zip(
            EXPECTED_FULL_RESULTS,
            map_concurrently(spark, collect_result, EXPECTED_FULL_RESULTS),
        )
    )


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_report_matches_hand_calculated_rows(results, name):
    schema, actual = results[name]
    assert_same_rows(actual, make_arrow_table(schema, EXPECTED_FULL_RESULTS[name]))


def test_portfolio_kpis_count_rejected_rows_from_all_three_tables(run):
    assert run("portfolio_kpis").first()[:2] == (4, 1 + 2 + 6)


def test_runoff_amortizes_balances_and_caps_final_payment(run):
    periods = {row[:2]: row[2:] for row in run("runoff_projection").collect()}
    assert len(periods) == 120 and periods["Prime", 60] == periods[None, 1] == (0, 0, 0)
    assert periods["Prime", 1] == pytest.approx(
        (6 + 0 + 1, 30 + 60 + 15, 576 + 140 + 186)
    )
    assert periods["Prime", 4] == pytest.approx(
        (6.06172425, 30 + 20 + 15, 646.12897425)
    )


def test_projection_applies_roll_rates_and_treats_buckets_without_exits_as_absorbing(
    run,
):
    projected_counts = {
        row[:3]: row.expected_facilities for row in run("bucket_projection").collect()
    }
    expected_by_horizon = [
        [1, 1, 0, 1, 0],
        [1 / 3, 2 / 3, 1, 1, 0],
        [1 / 9, 2 / 9, 2 / 3, 2, 0],
    ]
    for horizon, expected in enumerate(expected_by_horizon):
        actual = [
            projected_counts["Prime", horizon, bucket]
            for bucket in ("Current", "1-30", "31-60", "61-90", "90+")
        ]
        assert actual == pytest.approx(expected)
    assert projected_counts[None, 12, "Current"] == 1


def test_scores_on_first_bin_edge_fall_in_first_bin(spark):
    rows = [(date(2023, 3, 31), i / 10) for i in range(1, 11)] + [
        (date(2024, 1, 1), 0.1)
    ] * 5
    quarterly_psi = sorted(
        drift.compute_score_psi(
            make_df(spark, "score_date date, risk_score double", rows), 2023
        ).collect()
    )
    expected_psi = (0.55 - 0.1) * math.log(5.5) + 9 * (0.05 - 0.1) * math.log(0.5)
    assert quarterly_psi == [
        (date(2023, 1, 1), 10, 0),
        (date(2024, 1, 1), 5, pytest.approx(expected_psi)),
    ]


def test_psi_is_zero_for_constant_predictor_and_null_for_all_null_quarter(spark):
    rows = (
        [(date(2023, 6, 1), 7.0)] * 1000
        + [(date(2024, 1, 1), 7.0)] * 20
        + [(date(2024, 4, 1), None)] * 3
    )
    periods_df = make_df(
        spark, "period_end_date date, x double", rows + [(date(2024, 7, 1), 8.0)] * 20
    )
    baseline_psi, unchanged_psi, all_null_psi, shifted_psi = (
        row.psi
        for row in sorted(
            drift.compute_predictor_psi(periods_df, ["x"], 2023).collect()
        )
    )
    assert (baseline_psi, unchanged_psi, all_null_psi) == (
        0,
        0,
        None,
    ) and shifted_psi > 0.25


def test_categories_are_indexed_by_training_frequency_and_unseen_values_share_next_index(
    spark,
):
    industries_by_split = {
        "train": ["b", "b", "a", "B", None],
        "test": ["a", "a", "a", "new"],
    }
    rows = [
        (split, None, industry, None)
        for split, industries in industries_by_split.items()
        for industry in industries
    ]
    schema = "split string, risk_tier string, industry string, facility_type string"
    indexed_df = category_index(make_df(spark, schema, rows))
    assert {
        row[1:] for row in indexed_df.where("column_name = 'industry'").collect()
    } == {
        ("b", 0, 2, 0),
        ("B", 1, 1, 0),
        ("a", 2, 1, 3),
        (None, 3, 1, 0),
        ("new", 3, 0, 1),
    }
