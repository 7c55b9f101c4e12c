"""Reference SQL: for each job whose result plain SQL can state, a DuckDB query over the same tables.

The files live in ``plans/sql/<job>.sql``; each reads the tables as views
named after them. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has reference SQL."""
    folder = resources.files("fleetscope.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
