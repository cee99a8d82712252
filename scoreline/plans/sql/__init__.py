"""Reference SQL of the jobs with an exact answer, for DuckDB over the same tables.

Each ``NAME.sql`` states, independently of the DataFrame code, what the job of
the same name returns; the tests run both and compare the rows.  Tables are
read as views named ``match_results``, ``match_feed`` and ``competition_groups``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
