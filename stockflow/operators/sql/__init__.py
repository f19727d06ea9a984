"""DuckDB SQL stating what the read-only queries return, one file per query.

Each ``<query>.sql`` computes the query's result with its default parameters
over views named after the tables. The test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
