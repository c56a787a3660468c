"""Reference SQL of the queries whose result plain SQL states exactly.

Each `sql/<query>.sql` file, and each entry of the parse-pipeline SQL in
`parse_sql.py` and of the grading SQL in `grading_sql.py`, computes over the landed tables (registered as views under
their own names) the rows its query must return. The tests run them on
DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

from swellgrade.plans.grading_sql import GRADING_QUERIES
from swellgrade.plans.parse_sql import PARSE_QUERIES

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(PARSE_QUERIES)
    out.update(GRADING_QUERIES)
    return out
