"""Expected results, as SQL, for the queries whose result a plain SQL statement can state.

Each ``<query>.sql`` file beside this module is a DuckDB statement over the
input tables registered as views under their table names.  Tests run them
and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"


def load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}


EXPECTED_SQL = load()
