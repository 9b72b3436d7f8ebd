"""Reference implementations of the queries in DuckDB SQL, over views of the raw tables.

The statements are not tuned for scale and share no code with the Spark jobs, so the tests use them
as an independent oracle. A statement may reference another by name. Timestamps are naive UTC.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Build the full SQL statement for a query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in ctes and dependency in names():
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
