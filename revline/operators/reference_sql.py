"""Reference SQL for checking the operators against an independent engine.

Each query's SQL lives in ``sql/<name>.sql`` beside the operators, written
for DuckDB over the raw tables registered as views under their own names.
A file may start with ``-- uses: a, b`` naming other files it reads as
tables; ``reference_sql`` inlines them as common table expressions in
dependency order.  A named table without a file is one that the caller registers
from the library's own result (``built_tables``); such tables have hand-built
tests of their own.  Defaults (as_of 2025-03-01, roster 1..16) are written in.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
        text = "\n".join(lines[1:])
    return uses, text.strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def built_tables(name: str) -> set[str]:
    """Tables besides the raw ones that a query's SQL reads."""
    if name not in available():
        return {name}
    return set().union(*map(built_tables, _read(name)[0]))


def reference_sql(name: str) -> str:
    """The SQL of one query over the raw tables and its built tables."""
    order: list[str] = []
    seen: set[str] = built_tables(name)

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _read(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    body = _read(name)[1]
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} as (\n{_read(d)[1]}\n)" for d in deps)
    return f"with {ctes}\n{body}"
