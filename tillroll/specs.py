"""Reference SQL queries for validating job output with DuckDB.

Each job's query is stored next to its module as `<job>.sql`. It reads the four source tables by
name and may use the shared views below.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent

# In dependency order: a view may reference those listed before it.
_SHARED_VIEWS = (
    _PACKAGE / "sources" / "csv_lines.sql",
    _PACKAGE / "sources" / "saved_totals.sql",
    _PACKAGE / "operators" / "sale_lines.sql",
    _PACKAGE / "operators" / "purchase_lines.sql",
    _PACKAGE / "plans" / "ingestion" / "redelivered_files.sql",
    _PACKAGE / "plans" / "ingestion" / "repair_broken_lines.sql",
    _PACKAGE / "plans" / "reports" / "csv_totals.sql",
    _PACKAGE / "plans" / "maintenance" / "applying_lines.sql",
    _PACKAGE / "plans" / "baskets" / "basket_items.sql",
    _PACKAGE / "plans" / "baskets" / "basket_pairs.sql",
)


def get_job_sql(job: Callable) -> str | None:
    """Return the self-contained query for `job`, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_shared_views(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared views that `query` depends on as CTEs."""
    ctes: list[str] = []
    for view_path in reversed(_SHARED_VIEWS):
        if any(re.search(rf"\b{view_path.stem}\b", sql) for sql in (query, *ctes)):
            ctes.insert(
                0, f"{view_path.stem} AS (\n{view_path.read_text(encoding='utf-8')})"
            )
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
