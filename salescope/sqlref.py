"""Reference SQL of the analytics queries, for cross-checking results in DuckDB.

Each query's SQL sits beside its Spark code as ``<query>.sql`` and selects
from a ``clean_sales`` CTE, defined once in ``operators/clean_sales.sql`` over
the landed ``raw_transactions`` view. Queries over other tables are complete
statements and do not use the CTE.
"""

from __future__ import annotations

from importlib import resources

_CLEAN = ("operators", "clean_sales.sql")


def _read(package: str, name: str) -> str:
    return resources.files(f"salescope.{package}").joinpath(name).read_text(encoding="utf-8")


def clean_sales_cte() -> str:
    return _read(*_CLEAN)


def reference_sql(package: str, query: str) -> str:
    """Full SQL of ``query`` whose ``.sql`` file lives in ``salescope/<package>/``."""
    body = _read(package, f"{query}.sql")
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().upper().startswith("WITH"):
        return body
    return clean_sales_cte() + "\n" + body


def available(package: str) -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(f"salescope.{package}").iterdir() if p.name.endswith(".sql")
    )
