"""Reference SQL, one ``.sql`` file beside the job code for each job whose result SQL can state.

The statements are written for DuckDB over the landed tables registered as views under their table
names; the tests run them and compare their rows with the Spark jobs' rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def all_queries() -> dict[str, str]:
    """Every reference statement, keyed by the job it checks."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def query(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
