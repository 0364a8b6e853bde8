"""DuckDB SQL that states what some queries return, one ``<query>.sql`` file each.

The SQL reads the tables as views named after them.  It is a cross-check of
the Spark jobs, not part of them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to its SQL, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
