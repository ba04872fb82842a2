"""Tests for row-level column functions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column

from loanlens.functions import credit, dates, numeric, vectors
from tests.books import INF, NAN, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input (a value or tuple) to its expected output."""

    def check_cases(schema: str, expression: Column, cases: dict) -> None:
        inputs = [
            (i, *(case if isinstance(case, tuple) else (case,)))
            for i, case in enumerate(cases)
        ]
        results = (
            make_df(spark, f"number int, {schema}", inputs)
            .orderBy("number")
            .select(expression)
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return check_cases


def test_dpd_bucket_upper_bound_is_inclusive(check):
    cases = {
        0: "Current",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        60: "31-60",
        61: "61-90",
        90: "61-90",
        91: "90+",
    }
    check("days_past_due int", credit.dpd_bucket(), cases)


def test_negative_and_null_dpd_are_not_current(check):
    check("days_past_due int", credit.dpd_bucket(), {-5: "1-30", None: "90+"})


def test_dpd_bucket_supports_custom_edges(check):
    check(
        "late int",
        credit.dpd_bucket("late", edges=(7, 14)),
        {0: "Current", 7: "1-7", 8: "8-14", 15: "14+"},
    )


def test_utilization_is_uncapped_and_requires_positive_limit(check):
    cases = {
        (250.0, 1000.0): 0.25,
        (0.0, 80.0): 0.0,
        (120.0, 80.0): 1.5,
        (5.0, 0.0): None,
        (5.0, -1.0): None,
    }
    check(
        "outstanding_exposure double, credit_limit double",
        credit.utilization_ratio(),
        cases,
    )


def test_payment_ratio_is_one_when_nothing_is_due(check):
    cases = {
        (15.0, 30.0): 0.5,
        (90.0, 30.0): 3.0,
        (None, 30.0): None,
        (0.0, 0.0): 1.0,
        (None, None): 1.0,
    }
    check(
        "actual_payment double, scheduled_payment double",
        credit.payment_ratio(),
        cases | {(5.0, -1.0): 1.0},
    )


def test_vintage_months_truncates_toward_zero(check):
    cases = {
        (date(2022, 3, 10), date(2023, 3, 10)): 12,
        (date(2024, 1, 31), date(2024, 2, 29)): 1,
        (date(2024, 1, 30), date(2024, 2, 29)): 0,
        (date(2024, 1, 1), date(2024, 1, 31)): 0,
        (date(2024, 2, 15), date(2024, 1, 1)): -1,
    }
    check(
        "disbursement_date date, period_end_date date", credit.vintage_months(), cases
    )


def test_proxy_label_is_never_null(check):
    cases = {
        (59, 0): 0,
        (60, 0): 1,
        (20, 1): 1,
        (None, 0): 0,
        (None, 1): 1,
        (None, None): 0,
    }
    check("days_past_due int, rolled_worse_3mo int", credit.proxy_label(), cases)


def test_round_to_cents_rounds_decimal_representation_half_up(check):
    rounded = {1.005: Decimal("1.01"), 2.675: Decimal("2.68"), -0.005: Decimal("-0.01")}
    check(
        "amount double",
        numeric.round_to_cents("amount"),
        rounded | {1e15: None, INF: None, NAN: None, None: None},
    )


def test_share_in_cents_uses_rounded_amount(check):
    cases = {0.495: Decimal("0.02"), 0.494: Decimal("0.01"), 1234.5: Decimal("37.04")}
    check("amount double", numeric.share_in_cents("amount", Decimal("0.03")), cases)


def test_utc_date_ignores_session_time_zone(spark, check):
    cases = {
        datetime(2025, 1, 1, 23, 59, tzinfo=timezone.utc): date(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc): date(1969, 12, 31),
    }
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        check("moment timestamp", dates.utc_date("moment"), cases)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_positive_probability_supports_dense_and_sparse_vectors(spark):
    df = spark.createDataFrame(
        [(Vectors.dense([0.0, 1.0]),), (Vectors.sparse(2, {1: 1.0}),)], ["probability"]
    )
    assert df.select(vectors.positive_probability()).collect() == [(1.0,)] * 2
