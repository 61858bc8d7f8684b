"""DuckDB SQL reference implementations of the jobs, used as readable specifications and independent checks.

Each job's query is stored as ``sql/<job name>.sql`` in the job's package. Queries favour clarity over
scalability, and read from the input tables and the shared views below.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# (view name, package, SQL file name) in dependency order: a view may reference those before it.
_VIEWS = (
    ("listings", "staymart.cleaning", "clean_listings"),
    ("calendar", "staymart.cleaning", "clean_calendar"),
    ("reviews", "staymart.cleaning", "clean_reviews"),
    ("raw_cells", "staymart.cleaning", "raw_cells"),
    ("listing", "staymart.operators", "one_row_per_listing"),
    ("review", "staymart.operators", "one_row_per_review"),
    ("night", "staymart.operators", "night_states"),
    ("pairs", "staymart.market", "listing_calendar_pairs"),
    ("price_limits", "staymart.pricing", "price_limits"),
    ("deliveries", "staymart.sources", "route_landed_files"),
)


def build_job_sql(job: Callable) -> str | None:
    """Build a self-contained query for ``job`` with its views as CTEs. Return None if it has no SQL equivalent."""
    job_package = job.__module__.rpartition(".")[0]
    query = _read_sql_file(job_package, job.__name__) if job_package else None
    if query is None:
        return None
    ctes = [f"result AS (\n{query})"]
    for view, package, name in reversed(_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {view}\b", "".join(ctes)):
            ctes.insert(0, f"{view} AS (\n{_read_sql_file(package, name)})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _read_sql_file(package: str, name: str) -> str | None:
    sql_file = files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
