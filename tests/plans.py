"""Helpers for inspecting the physical plan of a DataFrame."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame) -> list[JavaObject]:
    """Return all operators of the final plan if ``df`` has been collected, otherwise of the initial plan."""
    return list(_walk_operators(df._jdf.queryExecution().executedPlan()))


def find_operators(operators: list[JavaObject], prefix: str) -> list[JavaObject]:
    return [
        operator for operator in operators if operator.nodeName().startswith(prefix)
    ]


def get_output_columns(operator: JavaObject) -> set[str]:
    return {attribute.name() for attribute in _seq_to_list(operator.output())}


def count_shuffled_rows(operators: list[JavaObject]) -> list[int]:
    """Return the number of rows written by each shuffle in a completed plan."""
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value()
        for shuffle in find_operators(operators, "Exchange")
    ]


def count_scanned_rows(operators: list[JavaObject]) -> int:
    """Return the total number of rows read by the Parquet scans in a completed plan."""
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in find_operators(operators, "Scan parquet")
    )


def _walk_operators(operator: JavaObject) -> Iterator[JavaObject]:
    yield operator
    name = operator.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [operator.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [operator.plan()]
    else:
        children = _seq_to_list(operator.children())
    for child in children:
        yield from _walk_operators(child)


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
