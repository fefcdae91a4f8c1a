"""SQL stating each job's expected result, as DuckDB-dialect text over the raw feed names.

Each ``sql/<name>.sql`` file states one result as a single SELECT. A first
line ``-- uses: a, b`` names the other results it reads; ``statement(name)``
inlines those as common table expressions, so every statement runs alone
against views named after the feeds (``appointments``, ``billing_lines``,
``patients``, ``doctors``, ``review_decisions``, ``confirmed_ledger``). The
test suite runs these statements to check the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:"):].split(",") if u.strip())
    lines = text.strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip(), uses


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The complete statement for ``name`` with its dependencies as CTEs."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _body(n)[1]:
            visit(dep)
        order.append(n)

    visit(name)
    body = _body(name)[0]
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    head = body.lstrip()
    if head.upper().startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{head[len('WITH RECURSIVE'):].lstrip()}"
    if head.upper().startswith("WITH"):
        return f"WITH {ctes},\n{head[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
