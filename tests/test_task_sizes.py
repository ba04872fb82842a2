"""Sorting a longer history increases task count, not task size, regardless of the shuffle partition setting."""

import pytest
from pyspark.sql import functions as F

from loanlens.operators import skew, validation
from loanlens.operators.features import build_latest_features
from loanlens.plans import quality
from loanlens.sources.book import read_parquet_book
from tests.books import make_borrower, make_facility, position, write_data_dir
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    ids = [f"F{i}" for i in range(200)]
    history = [
        position(period, 90 * (i % 2), facility_id)
        for i, facility_id in enumerate(ids)
        for period in range(2)
    ]
    book = {
        "borrowers": [make_borrower()],
        "facilities": [make_facility(facility_id) for facility_id in ids],
        "transactions": history,
    }
    return write_data_dir(tmp_path_factory.mktemp("long"), book)


@pytest.fixture
def task_rows(monkeypatch) -> list[int]:
    """Record the number of transactions each task validates, with a target of 25 rows per task."""
    sizes = []
    original_fold = validation.fold_old_periods

    def fold_spy(validated_df, periods):
        sizes.extend(
            size
            for _, size in validated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return original_fold(validated_df, periods)

    monkeypatch.setattr(skew, "TASK_ROWS", 25, raising=False)
    monkeypatch.setattr(validation, "fold_old_periods", fold_spy)
    return sizes


def partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_validation_limits_partition_size(spark, data_dir, task_rows):
    assert ("transactions", 400, 0, 400, 0) in quality.validate_portfolio(
        spark, data_dir
    ).collect()
    assert sum(task_rows) == 400 and max(task_rows) <= 50


def test_feature_build_limits_partition_size(large_cluster, data_dir, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 25)
    book = validation.StagedBook(read_parquet_book(large_cluster, data_dir))
    sizes = partition_sizes(build_latest_features(book.recent_positions, book.accounts))
    assert sum(sizes) == 200 and max(sizes) <= 25


def test_hot_key_sampling_avoids_separate_row_count(
    large_cluster, data_dir, monkeypatch
):
    raw_book = read_parquet_book(large_cluster, data_dir)
    counted_columns = []
    df_class = type(raw_book.transactions)
    original_count = type(raw_book.transactions).count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: counted_columns.extend(df.columns) or original_count(df),
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 25)
    sizes = partition_sizes(validation.ValidatedBook(raw_book).transactions.rows)
    assert sum(sizes) == 400 and max(sizes) <= 50
    assert "facility_id" not in counted_columns


@pytest.mark.parametrize(
    ("entity", "hot"), [("id", []), ("7", [7]), ("int(null)", [None])]
)
def test_hot_key_sampling_estimates_upper_bound_on_row_count(spark, entity, hot):
    session = spark.newSession()
    session.conf.set(skew.HOT_ROWS_SETTING, 1000)
    df = session.range(60_000, numPartitions=3).selectExpr("id", f"{entity} AS entity")
    hot_keys = skew.find_hot_keys(df, "entity")
    assert hot_keys == hot and 60_000 <= hot_keys.table_rows < 67_000
    assert skew.find_hot_keys(df, "entity").table_rows == hot_keys.table_rows
    assert skew.find_hot_keys(df.where("id < 0"), "entity") == []


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_small_partitions_preserve_borrower_and_facility_validation_results(
    large_cluster, tmp_path, monkeypatch, hot_rows
):
    borrowers = [make_borrower(f"B{i % 200}", revenue=float(i)) for i in range(210)]
    facilities = [make_facility(f"F{i % 200}", f"B{i}") for i in range(210)]
    borrowers += [make_borrower("B1")] * hot_rows
    facilities += [make_facility("F1", "B1")] * hot_rows
    raw_book = read_parquet_book(
        large_cluster,
        write_data_dir(tmp_path, {"borrowers": borrowers, "facilities": facilities}),
    )
    expected_tables = validation.ValidatedBook(raw_book).tables[:2]
    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    book = validation.ValidatedBook(raw_book)
    for table, expected in zip(book.tables, expected_tables):
        assert_same_rows(table.rows, expected.rows)
    for df in (book.borrowers.rows, book.facility_survivors, book.facilities.rows):
        sizes = partition_sizes(df)
        assert sum(sizes) == 200 and max(sizes) <= 25
