"""Reference SQL of the analyses, one DuckDB statement per file.

Each file states in plain SQL what the analysis of the same name returns, over
the raw tables registered as views named ``title_basics``, ``title_ratings``,
``title_crew`` and ``name_basics``. The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of one analysis."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
