"""Reference SQL of the queries, for checking them with an independent engine.

Each query's SQL is the shared chain of raw, silver and gold relations in
``sql/chain/mart_tables.sql`` followed by the query's own SELECT in
``sql/<query>.sql``.  A query file starting with ``-- after re-delivery``
runs on the raw table after the reissued green slices replaced the first
delivery's (``sql/chain/reloaded_bronze.sql``).  It runs on DuckDB over the delivered feed tables
registered as views under their table names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
RELOAD_MARK = "-- after re-delivery"
FIRST_BRONZE = "bronze AS (\n    SELECT * FROM delivered\n)"


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete statement computing query ``name``."""
    chain = _text("chain/mart_tables")
    tail = _text(name)
    if tail.startswith(RELOAD_MARK):
        chain = chain.replace(FIRST_BRONZE, _text("chain/reloaded_bronze"))
    return chain + tail
