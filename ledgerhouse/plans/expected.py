"""DuckDB SQL stating what jobs return, for tests: the files in ``sql``, and those in ``sql/vault`` on top of the vault tables."""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent / "sql"


def expected_sql() -> dict[str, str]:
    """The SQL of each job that has one, by the job's name."""
    tables = (FOLDER / "vault" / "_tables.sql").read_text()
    plain = {p.stem: p.read_text() for p in FOLDER.glob("*.sql")}
    return plain | {p.stem: tables + p.read_text() for p in (FOLDER / "vault").glob("[!_]*.sql")}
