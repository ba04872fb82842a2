"""Tests that skew-aware operators match their standard equivalents and spread hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.dedup import (
    get_latest_records_clustered,
    deduplicate_clustered,
    drop_redeliveries,
    get_latest_records,
    deduplicate,
)
from loanlens.operators.joins import build_key_filter, join_as_of, left_join_salted
from loanlens.operators.running import greatest_before, running_totals
from loanlens.operators.skew import HOT_ROWS_SETTING, find_hot_keys
from tests.books import NAN, make_df, period_date
from tests.compare import assert_same_rows
from tests.plans import get_executed_plan, find_operators, count_shuffled_rows

KEY = ["entity", "day"]


@pytest.fixture
def spark(spark):
    """Return a session where small test tables are not coalesced, broadcast or skipped by hot key detection."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_ROWS_SETTING, 1000)
    return session


@pytest.fixture(scope="module")
def resent() -> list[tuple]:
    """Return skewed rows over a few days: about a third share one entity and a sixth have a null entity."""
    choice = random.Random(1).choice
    entities = ["hot"] * 40 + [None] * 20 + [f"e{i}" for i in range(60)]
    amounts = [None, -1.0, 0.5, 2.0, float("inf")]
    return [
        (
            choice(entities),
            choice([None, 1, 2, 3]),
            choice(amounts),
            choice([None, "a", "B"]),
        )
        for _ in range(1200)
    ]


def max_partition_share(df: DataFrame) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def reference_deduplicate(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        rows,
        key=lambda row: [(value is None, value or 0) for value in row[2:]],
        reverse=True,
    )
    key_counts = Counter(row[:2] for row in rows)
    return [
        (*row, key_counts[key])
        for key, row in {row[:2]: row for row in sorted_rows}.items()
    ]


def test_find_hot_keys_orders_by_sampled_frequency(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 != 1 THEN id div 20 END AS entity"
    )
    assert find_hot_keys(df, "entity") == [-1, None]
    assert find_hot_keys(df, "entity", at_most=1) == [-1]


def test_find_hot_keys_does_not_scan_small_tables(spark):
    assert (
        find_hot_keys(
            spark.range(100).selectExpr("int(raise_error('read')) AS entity"), "entity"
        )
        == []
    )


@pytest.mark.parametrize(
    ("busy_rows", "max_busy"),
    [(10_000, 3), (100, 3), (300, 3), (1, 3)],
    ids=["nobody busy", "busy entity and null", "busy entity", "too many to list"],
)
def test_deduplication_strategies_match_reference(spark, resent, busy_rows, max_busy):
    spark.conf.set(HOT_ROWS_SETTING, busy_rows)
    schema = "entity string, day int, amount double, note string"
    df = make_df(spark, schema, resent)
    expected_df = make_df(
        spark, f"{schema}, copies long", reference_deduplicate(resent)
    )
    assert_same_rows(deduplicate_clustered(df, KEY, max_busy), expected_df)
    assert_same_rows(deduplicate(df.repartition(7), KEY), expected_df)


def test_hot_key_is_preaggregated_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS entity", "id % 5 AS day", "id"
    )
    deduped_df = deduplicate_clustered(df, KEY)
    assert len(deduped_df.collect()) == 20_005
    assert sum(count_shuffled_rows(get_executed_plan(deduped_df))) < 20_100


def test_redeliveries_are_partially_deduplicated_before_state_store(spark, tmp_path):
    spark.range(3000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, -1, id) AS id"
    ).write.parquet(f"{tmp_path}/landing")
    deduped_df = drop_redeliveries(
        spark.readStream.schema("id long").parquet(f"{tmp_path}/landing"), "id"
    )
    query = deduped_df.writeStream.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        <= 1
    )


def test_deduplicate_orders_nan_after_numbers_and_before_null(spark):
    rows = [("a", None), ("a", NAN), ("a", float("inf")), ("b", None), ("b", NAN)]
    actual = deduplicate(
        make_df(spark, "`the id` string, `amount.due` double", rows), ["the id"]
    ).toArrow()
    expected = [("a", float("inf"), 3), ("b", NAN, 2)]
    assert_same_rows(
        actual,
        make_df(spark, "`the id` string, `amount.due` double, copies long", expected),
    )


def test_get_latest_records_does_not_merge_versions(spark):
    versions = [("a", 9, None), ("a", 5, 1), ("a", None, 2), ("b", 1, None)]
    df = make_df(spark, "id string, value int, version int", versions)
    assert sorted(get_latest_records(df, ["id"], ["version"]).collect()) == [
        ("a", None, 2),
        ("b", 1, None),
    ]


def test_get_latest_records_clustered_matches_unclustered(spark, resent):
    versioned = [(*row[:3], i or None) for i, row in enumerate(resent)]
    df = make_df(
        spark,
        "entity string, day int, amount double, version int",
        versioned + versioned[::7],
    )
    assert_same_rows(
        get_latest_records_clustered(df, KEY, ["version"]),
        get_latest_records(df, KEY, ["version"]),
    )


def test_salted_join_matches_unsalted_join(spark, resent):
    child_df = make_df(
        spark, "entity string, child int", [(row[0], i) for i, row in enumerate(resent)]
    )
    parent_df = make_df(
        spark,
        "entity string, size int",
        [("hot", 1), ("hot", 2), ("e1", 3), (None, 4), ("childless", 5)],
    )
    spark.conf.set(HOT_ROWS_SETTING, 25)
    salted_df = left_join_salted(child_df, parent_df, "entity", ["child"])
    assert_same_rows(salted_df, child_df.join(parent_df, "entity", "left"))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    child_df = spark.range(4000).selectExpr("'hot' AS entity", "id")
    parent_df = make_df(spark, "entity string, size int", [("hot", 1)])
    assert (
        max_partition_share(left_join_salted(child_df, parent_df, "entity", ["id"]))
        < 0.5
    )


def test_build_key_filter_respects_distinct_key_limit(spark):
    df = spark.range(10)
    assert df.where(build_key_filter(spark.range(3), "id", at_most=3)).count() == 3
    assert df.where(build_key_filter(spark.range(0), "id")).count() == 0
    assert (
        df.where(
            build_key_filter(
                spark.range(999).selectExpr("id % 2 AS id"), "id", at_most=3
            )
        ).count()
        == 2
    )
    assert build_key_filter(spark.range(4), "id", at_most=3) is None


def test_as_of_join_never_matches_future_rows(spark):
    left_df = make_df(
        spark,
        "id string, day date",
        [("a", period_date(i)) for i in range(4)] + [("b", period_date(9))],
    )
    right_df = make_df(
        spark,
        "id string, seen date, score int",
        [("a", period_date(1), 7), ("a", period_date(3), None)],
    )
    joined_df = join_as_of(left_df, right_df, "id", "day", "seen").orderBy("id", "day")
    assert [(row.seen, row.score) for row in joined_df.collect()] == [
        (None, None),
        (period_date(1), 7),
        (period_date(1), 7),
        (period_date(3), None),
        (None, None),
    ]


@pytest.mark.parametrize("slices", [4, 31])
def test_running_aggregates_accumulate_across_partitions(spark, slices):
    rng = random.Random(2)
    sizes = {"hot": 900, None: 80, "z": 1}
    groups = {
        group: [rng.randint(-9, 99) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [
        (group, i, amount)
        for group, amounts in groups.items()
        for i, amount in enumerate(amounts)
    ]
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    df = make_df(spark, "g string, place int, amount long", rng.sample(rows, len(rows)))

    totals = running_totals(df, ["g"], ["place"], ["amount"]).orderBy("place").collect()
    prior_maxima = (
        greatest_before(df, ["g"], ["place"], F.col("amount"), "so_far")
        .orderBy("place")
        .collect()
    )
    for group, amounts in groups.items():
        assert [row.running_amount for row in totals if row.g == group] == list(
            accumulate(amounts)
        )
        assert {row.total_amount for row in totals if row.g == group} == {sum(amounts)}
        assert [row.so_far for row in prior_maxima if row.g == group] == [
            None,
            *accumulate(amounts[:-1], max),
        ]


def test_small_groups_option_gives_same_aggregates_with_one_shuffle(spark, resent):
    rows = [(row[0], i, row[1] or 0, row[2]) for i, row in enumerate(resent)]
    df = make_df(spark, "g string, place int, amount long, level double", rows)
    for aggregate, args in {
        running_totals: [["amount"]],
        greatest_before: [F.col("level"), "so_far"],
    }.items():
        actual_df = aggregate(df, ["g"], ["place"], *args, small_groups=True)
        assert len(find_operators(get_executed_plan(actual_df), "Exchange")) == 1
        assert_same_rows(actual_df, aggregate(df, ["g"], ["place"], *args))
