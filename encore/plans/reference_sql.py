"""DuckDB SQL stating what many jobs return, for checking them.

Each ``sql/<job>.sql`` holds one query over the input tables, registered as
views under their table names. Queries may use the common table expressions
of ``sql/clean_plays.sql`` (``typed``, ``kept``, ``cleaned``, ``history`` and
``clean_plays``), which restate the cleaning and merge rules independently
of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "clean_plays"


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"{prefix}\nSELECT * FROM (\n{body}\n) AS reference_result\n"
