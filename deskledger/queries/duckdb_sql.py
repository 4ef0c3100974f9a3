"""DuckDB reference SQL for the queries whose results can be specified exactly.

The files in ``sql/`` define the rows each query returns and are not tuned for performance. They
serve as an executable specification: the tests compare the Spark results against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_TABLE_NAME = re.compile(r"\b(?:from|join)\s+(\w+)")


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for table in _TABLE_NAME.findall(sql):
        if table not in ctes and has_statement(table):
            _collect_ctes(table, ctes)
    ctes[name] = sql


def build_statement(name: str) -> str:
    """Build a self-contained statement for ``sql/<name>.sql``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"with recursive {cte_sql}\nselect * from {name}"
