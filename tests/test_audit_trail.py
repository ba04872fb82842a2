"""The audit trail records a version for each change to a period and supports point-in-time queries."""

import random
from datetime import timedelta

import pytest

from loanlens.operators import audit_trail, running
from loanlens.plans.refresh import history_as_known_at, transaction_audit_trail
from loanlens.schemas import FEED, TRANSACTIONS
from loanlens.workspace import stage
from tests.books import (
    FEED_START,
    NAN,
    make_borrower,
    make_facility,
    make_df,
    position,
    make_feed_record,
    write_data_dir,
)
from tests.compare import assert_same_rows, get_expected_result, values
from tests.plans import get_executed_plan, find_operators, count_shuffled_rows


def test_resent_records_are_ignored_and_reverted_values_create_new_version(
    spark, tmp_path
):
    original = position(0, scheduled=None, paid=NAN)
    feed = [
        make_feed_record(1, 1, original),
        *[make_feed_record(5, 2, position(0, dpd=30))] * 2,
        make_feed_record(4, 2, position(0, dpd=10)),
        make_feed_record(6, 3, position(0, dpd=None)),
        make_feed_record(2, 4, original),
        make_feed_record(3, 4, position(2, dpd=60)),
    ]
    tables = {
        "borrowers": [make_borrower()],
        "facilities": [make_facility()],
        "transactions": [original, position(1, dpd=5)],
    }
    data_dir = write_data_dir(tmp_path / "data", tables | {"transaction_feed": feed})
    output_dir = str(tmp_path / "out")

    audit_df = transaction_audit_trail(spark, data_dir, output_dir).orderBy(
        "period_end_date", "version_no"
    )
    summary_df = audit_df.selectExpr(
        "version_no",
        "days_past_due",
        "record_id",
        "hour(known_from)",
        "hour(known_until)",
    )
    assert summary_df.collect() == [
        *[
            (1, 0, None, None, 2),
            (2, 10, 4, 2, 2),
            (3, 30, 5, 2, 4),
            (4, 0, 2, 4, None),
        ],
        (1, 5, None, None, None),
        (1, 60, 3, 4, None),
    ]
    for hour, expected_dpd in {1: [0, 5], 2: [30, 5], 4: [0, 5, 60]}.items():
        snapshot_df = history_as_known_at(
            spark, output_dir, FEED_START + timedelta(hours=hour)
        )
        assert values(snapshot_df, "days_past_due") == expected_dpd


def test_unchanged_periods_are_not_shuffled_after_staging(large_cluster):
    initial_df = stage(
        make_df(
            large_cluster, TRANSACTIONS, [position(period) for period in range(200)]
        )
    )
    feed_df = stage(
        make_df(large_cluster, FEED, [make_feed_record(1, 1, position(0, dpd=30))])
    )
    audit_df = audit_trail.versions(initial_df, feed_df)
    assert len(audit_df.collect()) == 201
    assert max(count_shuffled_rows(get_executed_plan(audit_df))) < 10


def test_periods_with_few_corrections_need_one_shuffle_and_one_sort(large_cluster):
    initial_df = stage(
        make_df(large_cluster, TRANSACTIONS, [position(period) for period in range(20)])
    )
    corrections = [
        make_feed_record(i, i, position(i % 20, dpd=i)) for i in range(1, 61)
    ]
    audit_df = audit_trail.versions(
        initial_df, stage(make_df(large_cluster, FEED, corrections))
    )
    assert len(audit_df.collect()) == 80
    plan = get_executed_plan(audit_df)
    assert count_shuffled_rows(plan) == [80] and len(find_operators(plan, "Sort")) == 1


def test_history_validation_does_not_rescan_parent_tables(
    spark, awkward_dir, monkeypatch
):
    input_files = []
    original_versions = audit_trail.versions

    def spy_versions(initial_df, *args):
        input_files.extend(initial_df.inputFiles())
        return original_versions(initial_df, *args)

    monkeypatch.setattr(audit_trail, "versions", spy_versions)
    assert_same_rows(
        transaction_audit_trail(spark, awkward_dir),
        get_expected_result("transaction_audit_trail", awkward_dir),
    )
    assert [file.rpartition("/")[2] for file in input_files if awkward_dir in file] == [
        "loan_transactions.parquet"
    ]


@pytest.mark.parametrize("hot_periods", [[], [("F1", 0)], [("F1", 0), ("F2", 3)]])
def test_only_hot_keys_are_sliced_and_versions_match_reference(
    large_cluster, tmp_path, monkeypatch, hot_periods
):
    choice = random.Random(3).choice

    def make_random_position(facility_id: str | None, period: int | None) -> tuple:
        return position(
            period, choice([0, 30]), facility_id, paid=choice([None, NAN, 0.0, -0.0])
        )

    periods = [
        (facility_id, period)
        for facility_id in ("F1", "F2", "F3", "orphan", None)
        for period in (0, 1, 2, 3, None)
    ]
    feed = [
        make_feed_record(record_id, choice(range(9)), make_random_position(*key))
        for record_id, key in enumerate(periods * 4 + hot_periods * 200)
    ]
    tables = {
        "borrowers": [make_borrower()] * 2,
        "facilities": [
            make_facility(facility_id) for facility_id in ("F1", "F1", "F2", "F3", None)
        ],
        "transactions": [
            make_random_position(*key) for key in periods * 2 if key[1] != 3
        ],
        "transaction_feed": feed + feed[::3],
    }
    data_dir = write_data_dir(tmp_path, tables)
    sliced_facility_ids = set()
    original_slice = running._slice

    def spy_slice(df, *args):
        sliced_facility_ids.update(values(df, "facility_id"))
        return original_slice(df, *args)

    monkeypatch.setattr(running, "_slice", spy_slice)
    assert_same_rows(
        transaction_audit_trail(large_cluster, data_dir),
        get_expected_result("transaction_audit_trail", data_dir),
    )
    assert sliced_facility_ids == {facility_id for facility_id, _ in hot_periods}
