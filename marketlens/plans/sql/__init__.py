"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes, over the input tables registered as views
under their own names, the same rows as the job of that name with its
default parameters.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
