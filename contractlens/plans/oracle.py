"""DuckDB SQL that states what each job returns, kept beside the jobs.

Each ``sql/NAME.sql`` file is one query over the input tables registered as
views under their table names. Tests run the job and the SQL on the same
tables and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every job with a SQL statement of its result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
