"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` computes the job's result from the raw tables registered
under their own names; tests run it and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
