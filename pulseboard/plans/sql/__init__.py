"""Reference SQL (DuckDB dialect) stating what a ready-made job returns.

Each ``<job>.sql`` file is one SELECT over the app's tables registered as views under
their own names, with the job's default parameters written in. The test suite runs
it next to the Spark job and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
