"""Reference implementations of the queries in DuckDB SQL.

The statements favour clarity over scalability and share no code with the Spark plans, so the tests use them as an
independent oracle. Each ``.sql`` file defines the result it is named after, based on the data directory's tables and on
other results. A ``{name}`` placeholder inlines that result's query, evaluated against the tables the file overrides.
"""

import re
from collections.abc import Collection
from importlib import resources


def build_statement(name: str, predefined: Collection[str] = ()) -> str:
    """Build the query for a result, adding every dependency not in ``predefined`` as a common table expression."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_file = resources.files(__name__) / f"{cte_name}.sql"
        if cte_name in ctes or cte_name in predefined or not sql_file.is_file():
            return
        sql = sql_file.read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            add_cte(dependency)
        local_ctes = re.findall(r"(\w+) AS \(", sql)
        ctes[cte_name] = re.sub(
            r"\{([a-z_]+)\}", lambda match: build_statement(match[1], local_ctes), sql
        )

    add_cte(name)
    if name not in ctes:
        raise KeyError(f"no SQL defines {name}")
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
