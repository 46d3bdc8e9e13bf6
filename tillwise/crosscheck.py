"""DuckDB reference queries for cross-checking Spark results.

Each SQL file is in the ``duckdb_sql`` folder next to its Spark query and is written for clarity
rather than scale. A statement can declare dependencies with a line such as
``-- uses: sales, price_fence``; these are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in Path(__file__).parent.glob("*/duckdb_sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates and trained models have none."""
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build a query's full SQL statement, which expects views named after the source tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text("utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
