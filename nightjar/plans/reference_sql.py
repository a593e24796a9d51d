"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file computes the same rows as the Spark plan of the
same name over tables registered as views under their source names.  They are
kept beside the plans as executable specifications; the test suite compares
every plan with its file.  Files may use the shared definitions of
``sql/_base.sql`` (first order versions, first-delivered lines, line revenue).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def _base_ctes() -> str:
    """The shared common table expressions, without the WITH keyword."""
    base = (SQL_DIR / "_base.sql").read_text()
    return "\n".join(line for line in base.splitlines() if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    base = _base_ctes()
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {base},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {base},\n{body[4:].lstrip()}"
    return f"WITH {base}\n{body}"
