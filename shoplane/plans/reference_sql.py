"""Reference SQL for jobs whose result can be stated as one query.

Each ``sql/<job>.sql`` file states what the job of that name returns, written
for DuckDB over the shop tables registered as views under their own names.
The test suite runs both and compares the rows; the Spark job is the
implementation, the SQL is its specification.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
