"""Plain SQL statements of what some jobs return, for cross-checking them.

Each statement reads the landed tables registered as views under their
table names (staged_rows, labelled_rows, ...). Statements over the expense
ledger (or the typed labelled rows) are written against a `ledger` (or
`enriched`) relation and get that relation's own SQL prepended as a common
table expression.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


# A statement marked "-- over: <relation>" reads that relation, defined by the
# statement of another job: ledger (the expense ledger), enriched (typed
# labelled rows) or dates (parsed date cells).
_RELATIONS = {"ledger": "expense_ledger", "enriched": "scan_enriched", "dates": "normalize_dates"}


def statement(name: str) -> str:
    """The SQL statement for `name`, with the relation it reads prepended."""
    body = _read(name)
    for relation, source in _RELATIONS.items():
        if f"-- over: {relation}" in body:
            return f"WITH {relation} AS (\n{_read(source)}\n)\nSELECT * FROM (\n{body}\n) AS result"
    return body


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
