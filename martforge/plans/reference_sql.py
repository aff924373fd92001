"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

Each ``sql/<name>.sql`` file holds one SELECT over the five source tables (registered as
views under their own names) and over other files, which it lists in a ``-- needs:``
line. ``reference_sql(name)`` chains a file and everything it needs as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    needs: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return text.strip().rstrip(";"), tuple(needs)


def _ordered(name: str, seen: list[str]) -> None:
    for dep in _body(name)[1]:
        if dep not in seen:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The full statement for ``name``: its dependencies as CTEs, then its own SELECT."""
    chain: list[str] = []
    _ordered(name, chain)
    ctes = [f"{dep} AS (\n{_body(dep)[0]}\n)" for dep in chain[:-1]]
    body = _body(name)[0]
    return ("WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)") if ctes else body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
