"""Tests that binned random forest training on large datasets produces the same kind of model as Spark ML."""

from datetime import date
from hashlib import md5

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from loanlens.functions.vectors import positive_probability
from loanlens.modeling import binned_forest, encoding, explain, training
from loanlens.plans import forecasts
from loanlens.workspace import stage
from tests.books import make_borrower, make_facility, position, write_data_dir


@pytest.fixture(scope="module")
def examples(spark):
    """Return examples where about 80% of rows over 60 days past due or in Energy default, and no others do."""
    column_overrides = {
        "facility_id": "string(id)",
        "borrower_id": "string(id div 3)",
        "period_end_date": "date'2023-01-01' + int(id % 365)",
        "horizon_end": "date'2023-04-01' + int(id % 365)",
        "risk_tier": "array('Prime', 'Subprime')[pmod(hash(id, 1), 2)]",
        "industry": "array('Retail', 'Energy', '', null)[pmod(hash(id, 2), 4)]",
        "facility_type": "string(null)",
        "annual_revenue": "array(double(hash(id, 3)), null, double('nan'), double('inf'))[id % 7 % 4]",
        "dpd_max_trailing6": "10 * pmod(hash(id, 4), 10)",
    }
    columns = (
        dict.fromkeys(encoding.NUMERIC_PREDICTORS, "double(null)") | column_overrides
    )
    df = spark.range(6000, numPartitions=2).select(
        [F.expr(sql).alias(name) for name, sql in columns.items()]
    )
    label = F.expr(
        "int(if(pmod(hash(facility_id), 5) < 4, dpd_max_trailing6 > 60 OR industry <=> 'Energy', false))"
    )
    return stage(df.withColumns({"label": label, "default_next3": label}))


def force_large_dataset_path(monkeypatch):
    monkeypatch.setattr(training, "LARGE_FIT_ROWS", 100)
    monkeypatch.setattr(
        RandomForestClassifier,
        "_fit",
        lambda *_: pytest.fail("the rows were cached in full"),
    )


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def scores(model, df) -> np.ndarray:
    return (
        training.with_score(model, df)
        .orderBy("facility_id")
        .toArrow()["risk_score"]
        .to_numpy()
    )


def test_binned_forest_approximates_spark_ml_regardless_of_partitioning(
    examples, monkeypatch
):
    expected = scores(training.fit_model(examples, training.forest()), examples)
    force_large_dataset_path(monkeypatch)
    model = training.fit_model(examples, training.forest())
    actual = scores(model, examples)
    assert np.abs(actual - expected).mean() < 0.04 and actual.mean() == pytest.approx(
        expected.mean(), abs=0.005
    )
    assert (
        actual
        == scores(
            training.fit_model(examples.repartition(3), training.forest()), examples
        )
    ).all()
    rows = explain.with_contributions(model, examples.limit(50)).collect()
    assert [row.base_score + sum(row.contributions) for row in rows] == pytest.approx(
        [row.risk_score for row in rows]
    )


def test_binned_forest_rejects_unsupported_params_and_classifiers():
    unsupported = [
        training.forest().setImpurity("entropy"),
        training.forest().setMaxDepth(20),
        training.decision_tree(),
    ]
    assert binned_forest.can_grow(training.forest()) and not any(
        map(binned_forest.can_grow, unsupported)
    )


def test_binned_forest_bootstraps_from_all_rows_and_round_trips(
    examples, monkeypatch, tmp_path
):
    force_large_dataset_path(monkeypatch)
    model = training.fit_model(examples, training.forest(), label="default_next3")
    training.save_model(model, str(tmp_path))
    assert (
        scores(training.load_model(str(tmp_path)), examples) == scores(model, examples)
    ).all()
    nodes_df = examples.sparkSession.read.parquet(
        f"{tmp_path}/stages/*Forest*/data"
    ).select("nodeData.*")
    root_counts = np.array(
        [row.impurityStats for row in nodes_df.where("id = 0").collect()]
    )
    class_counts = [examples.where(F.col("label") == label).count() for label in (0, 1)]
    assert len(root_counts) == 100 and root_counts.mean(axis=0) == pytest.approx(
        class_counts, rel=0.01
    )
    assert root_counts.std(axis=0) == pytest.approx(np.sqrt(class_counts), rel=0.25)


def test_forest_scoring_uses_dense_vectors_without_changing_scores(
    examples, monkeypatch
):
    model = training.fit_model(examples, training.forest().setNumTrees(5))
    expected = (
        model.transform(examples)
        .orderBy("facility_id")
        .select(positive_probability())
        .toArrow()[0]
        .to_numpy()
    )
    calls = record_calls(monkeypatch, RandomForestClassificationModel, "_transform")
    assert (scores(model, examples) == expected).all()
    ((_, encoded_df),) = calls
    assert {type(row.features) for row in encoded_df.select("features").collect()} == {
        DenseVector
    }


def test_forecast_stages_only_required_rows_and_columns(spark, monkeypatch, tmp_path):
    book = {
        "borrowers": [make_borrower()],
        "facilities": [make_facility()],
        "transactions": list(map(position, range(12))),
    }
    data_dir = write_data_dir(tmp_path, book)
    calls = record_calls(monkeypatch, forecasts, "stage")
    period_ends = sorted(
        row.period_end_date
        for row in spark.read.parquet(f"{data_dir}/loan_transactions.parquet").collect()
    )
    forecast_df = forecasts.forward_default_model(
        spark, data_dir, cutoff=period_ends[5]
    )
    assert (
        sorted(row.period_end_date for row in forecast_df.collect()) == period_ends[6:9]
    )
    ((staged_df,),) = calls
    assert dict(staged_df.groupBy("split").count().collect()) == {"train": 3, "test": 3}
    assert set(staged_df.columns) == {
        "facility_id",
        "period_end_date",
        *encoding.PREDICTORS,
        "default_next3",
        "split",
    }


def test_binned_forests_differing_only_in_depth_are_trained_once(examples, monkeypatch):
    force_large_dataset_path(monkeypatch)
    forests = {
        f"depth_{depth}": training.forest().setNumTrees(10).setMaxDepth(depth)
        for depth in (2, 4)
    }
    forests["reseeded"] = training.forest().setNumTrees(10).setMaxDepth(1).setSeed(7)
    expected = {
        name: scores(training.fit_model(examples, forest), examples)
        for name, forest in forests.items()
    }
    calls = record_calls(monkeypatch, binned_forest, "_grow_trees")
    models = training.fit_models(examples, forests)
    assert sorted(forest.getMaxDepth() for forest, *_ in calls) == [1, 4]
    assert all(
        (scores(models[name], examples) == expected[name]).all() for name in forests
    )
