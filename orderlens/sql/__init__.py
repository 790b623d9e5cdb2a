"""Reference SQL (DuckDB dialect) stating what several queries return.

The files here are an independent formulation of the queries, run by the tests over the same
Parquet tables registered as views under their table names; they are not used by the Spark
jobs. ``common.sql`` holds shared common table expressions; every other file is one query's
SELECT, named after the query.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent


@cache
def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    common = "\n".join(line for line in _read("common").splitlines()
                       if not line.startswith("--"))
    return f"WITH {common}\n{_read(name)}"
