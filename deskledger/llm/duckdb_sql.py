"""Plain DuckDB SQL for some of the reports in ``queries``. The tests compare the two."""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
