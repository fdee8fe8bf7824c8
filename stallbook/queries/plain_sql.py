"""Independent reference implementations of the queries in DuckDB SQL, used to compute expected results in tests.

`sql/<query>.sql` is written for clarity, not speed. It can reference the raw tables and any other SQL file in the
directory by name. Files that start with `_` are shared CTEs rather than queries.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements() -> dict[str, str]:
    """Return a standalone SQL statement for each query that has a reference implementation."""
    return {
        name: build_standalone_query(sql)
        for name, sql in _load_definitions().items()
        if not name.startswith("_")
    }


def build_standalone_query(query: str) -> str:
    """Return `query` with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_definitions() and name not in ctes:
                collect_dependencies(_load_definitions()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_definitions()[name]})"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).with_name("sql").glob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
