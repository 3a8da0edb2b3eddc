"""Reference SQL for the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside the jobs defines one relation as a SELECT over
the input tables (registered as views under their own names) and over other
relations it lists on a ``-- requires:`` line. ``reference_sql(name)`` chains
a relation and everything it requires into one WITH query.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


@lru_cache(maxsize=None)
def _read(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    requires: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- requires:"):
            requires += [r.strip() for r in line.split(":", 1)[1].split(",") if r.strip()]
        else:
            body.append(line)
    return "\n".join(body).strip().rstrip(";"), tuple(requires)


def _ordered(name: str, seen: dict[str, None]) -> None:
    for dep in _read(name)[1]:
        if dep not in seen:
            _ordered(dep, seen)
    seen.setdefault(name, None)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained query computing relation ``name``."""
    order: dict[str, None] = {}
    _ordered(name, order)
    deps = [n for n in order if n != name]
    body = _read(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[0]}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
