"""Reference SQL for DuckDB: an independent statement of what each warehouse query returns.

Each ``sql/<query>.sql`` file is appended to ``sql/warehouse_prelude.sql``, which parses the
landed line tables (registered as views ``encounter_rows``, ``mapping_lines`` and
``code_lines``) with DuckDB's own functions. Tests run both engines on the same tables and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "warehouse_prelude"

# Queries whose result holds a load time cannot be stated by SQL; their files compare
# every column except load_ts.
WITHOUT_LOAD_TIME = ("load_fact_patient_visits", "upsert_fact_patient_visits")


def reference_queries() -> list[str]:
    """Names of the queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"
