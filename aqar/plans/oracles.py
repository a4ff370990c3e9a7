"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each query's SQL lives in ``aqar/plans/sql/<query>.sql`` and reads the raw
tables as views named after them. Shared steps (validation and cleaning of the
two datasets) are spliced in from ``_clean_transactions.sql`` and
``_clean_projects.sql`` where a query names ``{clean_transactions}`` or
``{clean_projects}``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    parts = {p.stem.lstrip("_"): p.read_text() for p in SQL_DIR.glob("_*.sql")}
    out = {}
    for p in sorted(SQL_DIR.glob("[!_]*.sql")):
        text = p.read_text()
        for _ in range(5):
            for name, body in parts.items():
                text = text.replace("{" + name + "}", "(" + body.strip().rstrip(";") + ")")
        out[p.stem] = text
    return out


ORACLE_SQL = _load()
