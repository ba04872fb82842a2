"""Order-independent result comparisons and reference implementations for tests."""

import os
from collections.abc import Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanlens.modeling import scorecard
from loanlens.plans.sql import build_statement

TABLES = (
    "borrowers",
    "facilities",
    "loan_transactions",
    "transaction_feed",
    "bureau_scores",
    "csv_lines",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = f"{data_dir}/{table}.parquet"
            if os.path.exists(path):
                # Materialize the table: Parquet statistics exclude NaN, so predicate pushdown on a view could skip NaN rows.
                connection.execute(
                    f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_expected_result(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB and return the result."""
    return run_sql(build_statement(query_name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance; NaN is distinct from null."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        mismatches = np.flatnonzero(
            ~_compare_values(actual[name], expected[name].cast(actual[name].type))
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first "
            f"{actual.slice(mismatches[0], 1).to_pylist()} != {expected.slice(mismatches[0], 1).to_pylist()}"
        )


def values(
    df: DataFrame, column: str, order_by: Sequence[str] = ("period_end_date",)
) -> list:
    """Collect a column's values into a list, sorted by `order_by`."""
    return [row[column] for row in df.orderBy(*order_by).collect()]


def brute_force_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute AUC as the fraction of positive-negative pairs where the positive scores higher. Ties count as 0.5."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))


def brute_force_ks(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute the KS statistic as the largest gap between the true and false positive rates over all cutoffs."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return float(
        max(
            abs(np.mean(positives >= cutoff) - np.mean(negatives >= cutoff))
            for cutoff in set(scores)
        )
    )


def scorecard_gradient(
    pdf: pd.DataFrame, predictors, label: str, odds_ratios: dict
) -> np.ndarray:
    """Compute the gradient of the L2-regularized logistic loss, which is zero only at the optimum."""
    pdf = pdf[np.isfinite(pdf[list(predictors)].astype(float)).all(axis=1)]
    features = pdf[list(predictors)].astype(float)
    design_matrix = np.column_stack(
        [
            np.ones(len(pdf)),
            ((features - features.mean()) / features.std(ddof=0)).fillna(0),
        ]
    )
    weights = np.log([odds_ratios[term] for term in ("intercept", *predictors)])
    errors = 1 / (1 + np.exp(-design_matrix @ weights)) - pdf[label].to_numpy()
    return design_matrix.T @ errors / len(pdf) + 2 * scorecard.L2_PENALTY * np.append(
        0, weights[1:]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, ignoring timestamp time zones."""
    return [
        (field.name, str(field.type).partition(", tz=")[0].rstrip("]"))
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_values(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return nulls_match & np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
        )
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
