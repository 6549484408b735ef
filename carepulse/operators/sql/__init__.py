"""Plain SQL statements of what each query returns, for differential tests.

Every ``<name>.sql`` file states one query's result in standard SQL over the
raw tables (``patients``, ``providers``, ``encounters``, ``diagnoses``,
``billing``).  The staging tables ``stg_patients``, ``stg_encounters`` and
``stg_billing`` are defined once in ``_staging.sql`` and prepended as common
table expressions, so each statement reads like a report over staged data.
The statements are written for clarity, not speed, and reach each result by other
steps than the Spark operators where they can, so they check them independently.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8").strip()


def names() -> list[str]:
    """Names of all queries that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
