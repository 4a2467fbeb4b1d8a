"""Reference implementations of the jobs in DuckDB SQL.

Each job's query is in a ``<job>.sql`` file next to its code and reads views named after the stored
tables. Tests compare the job's output against it. A first-line directive such as
``-- uses: concept_sync`` includes other SQL files as CTEs of the same name.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Return ``<name>.sql`` as a self-contained query, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8").strip()
        first_line = sql.splitlines()[0]
        if first_line.startswith(USES_DIRECTIVE):
            for dependency in first_line.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
