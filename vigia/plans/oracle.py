"""DuckDB SQL stating the results of the queries that plain SQL can express.

Each ``sql/<query>.sql`` file reads the stored tables as views named
``activations``, ``listing_pages`` and ``region_boxes`` and returns what the
query of the same name returns.  They are written independently of the Spark
code, as brute-force global windows and joins, and serve as tests of it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
