"""DuckDB statements that state what some queries return, for testing them.

Each ``<query>.sql`` file beside this module reads views named after the
tables (``access_logs``, ``system_logs``, ``anomalies``, ``log_lines``) and
returns the query's rows with its default parameters.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
