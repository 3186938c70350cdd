"""Reference SQL for the jobs, in DuckDB's dialect, used to test them.

`sql/common.sql` holds the shared steps as common table expressions, written
row by row; `sql/<job>.sql` is the final SELECT of one job.  The statement
reads the input tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
COMMON = "common"


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != COMMON)


def reference_sql(name: str) -> str:
    """The complete statement for one job."""
    common = (SQL_DIR / f"{COMMON}.sql").read_text().strip()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    return f"WITH RECURSIVE\n{common}\n{body}\n"
