"""DuckDB SQL stating what jobs return, used by the tests to check the Spark jobs.

The SQL lives beside the job modules in ``feedload/plans/sql/<job>.sql`` and
runs over the tables registered as views under their own names.  Jobs whose
result depends on a load time use the same rule as the jobs: one second
after the newest stored load time, or the newest stored one for reports on
the last load.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_sql()
