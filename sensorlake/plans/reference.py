"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, over the landing tables registered
as views under their own names, exactly what the query of that name
returns.  The tests run both and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of one query, or None when it has none."""
    path = resources.files("sensorlake.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("sensorlake.plans").joinpath("sql")
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
