"""Reference SQL (DuckDB dialect) for reports whose result SQL can state.

Each ``<report>.sql`` file computes the same rows as the report of that name,
over views named after the mirror tables.  The test suite runs both and
compares them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every SQL file in this package."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
