"""DuckDB reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file is one SELECT over the exports (registered as
views under their own names) and the shared definitions of ``sql/shared.sql``
(current_orders, item_facts, order_facts, kept_reviews, ...).  The tests run
both engines on the same folder and compare the results row for row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_SHARED = "shared"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``: shared definitions plus its query."""
    shared = (SQL_DIR / f"{_SHARED}.sql").read_text()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {shared.strip()}\nSELECT * FROM (\n{body}\n) AS result"
