"""DuckDB reference SQL, one file per query, named for what it computes.

Each statement reads the pipeline's tables as views registered under their
own names and states the query's result independently of the Spark plan, so
tests can compare the two. Files in ``series`` hold only their last SELECT,
which follows the common steps in ``series/steps.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SERIES = _HERE / "series"


def available() -> list[str]:
    """Names of queries that have reference SQL."""
    return sorted(p.stem for p in (*_HERE.glob("*.sql"), *_SERIES.glob("*.sql")) if p.stem != "steps")
