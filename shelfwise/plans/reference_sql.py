"""Reference SQL for reports whose result SQL can state exactly.

Each report's SQL is the shared prelude (clean tables and star schema rebuilt
from the raw tables, in DuckDB's dialect) followed by the report's own final
query, so an independent engine can recompute the report from the same
Parquet files. Tests compare the Spark reports against it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "clean_and_star"
RAW_TABLES = ("raw_products", "raw_customers", "raw_order_lines")


def reports_with_sql() -> list[str]:
    """Reports with their own SQL file (fragments start with an underscore)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE and not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """Complete SQL text for one report: prelude, fragments it uses, its final query.

    A body whose first line is ``-- uses: _fragment`` gets that fragment's CTEs
    inserted after the prelude.
    """
    parts = [(SQL_DIR / f"{PRELUDE}.sql").read_text().rstrip()]
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        for fragment in first.split(":", 1)[1].split(","):
            parts.append((SQL_DIR / f"{fragment.strip()}.sql").read_text().rstrip())
    parts.append(body)
    return "\n".join(parts)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reports_with_sql()}
