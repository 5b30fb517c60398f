"""Reference SQL (DuckDB dialect) stating what some jobs return, over the landing tables
registered as views under their names. Used to test the jobs.

A file may start with ``-- with: a, b``: the named queries are then prepended as common
table expressions, so one query can build on another's result. A file whose body starts
with a comma adds its own common table expressions after those."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_WITH = "-- with:"


def reference_sql(name: str) -> str:
    """The SQL of ``name``, with the queries it builds on prepended."""
    text = (_HERE / f"{name}.sql").read_text()
    lines = text.splitlines()
    if not lines or not lines[0].startswith(_WITH):
        return text
    deps = [n.strip() for n in lines[0].removeprefix(_WITH).split(",") if n.strip()]
    ctes = ",\n".join(f"{dep} AS (\n{reference_sql(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\n" + "\n".join(lines[1:])


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
