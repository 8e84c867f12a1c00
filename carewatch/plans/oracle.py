"""DuckDB statements that state what the reports return, as independent checks.

Each ``sql/<report>.sql`` file is one DuckDB query over the input tables,
registered as views under their table names (``uplinks``, ``device_lines``,
``card_lines``, ``gateway_lines``). Shared steps (decoding, registries, the
geofence and inactivity rules) are named CTEs in ``sql/shared/``; a file's
first line ``-- needs: a, b`` lists the steps it uses, and the statement is
assembled as one ``WITH`` list in dependency order. The rules are restated in
plain SQL with single windows and literal tick-by-tick definitions, so a
report and its statement agreeing is evidence that both read the rules the
same way.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_DIR = SQL_DIR / "shared"


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- needs:"):
        return []
    return [name.strip() for name in first[len("-- needs:"):].split(",") if name.strip()]


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("-- needs:")).strip()


def _ordered_steps(needs: list[str]) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _needs((SHARED_DIR / f"{name}.sql").read_text(encoding="utf-8")):
            visit(dep)
        order.append(name)

    for name in needs:
        visit(name)
    return order


def compose(text: str) -> str:
    """One runnable statement from a report file and the shared steps it needs."""
    steps = [_body((SHARED_DIR / f"{n}.sql").read_text(encoding="utf-8")) for n in _ordered_steps(_needs(text))]
    body = _body(text)
    if not steps:
        return body
    head = "WITH " + ",\n".join(steps)
    if body.upper().startswith("WITH "):
        return head + ",\n" + body[5:]
    return head + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Report name to DuckDB SQL text, for every statement in ``sql/``."""
    return {path.stem: compose(path.read_text(encoding="utf-8")) for path in sorted(SQL_DIR.glob("*.sql"))}


def float_queries() -> dict[str, str]:
    """Statements in ``sql/float/``: reports whose means agree with DuckDB only
    up to floating-point rounding, so they are compared with a tolerance."""
    return {path.stem: compose(path.read_text(encoding="utf-8"))
            for path in sorted((SQL_DIR / "float").glob("*.sql"))}
