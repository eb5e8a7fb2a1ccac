"""DuckDB statements that state, in plain SQL, what some jobs return.

Each ``<job>.sql`` file in this folder computes the result of the job of the
same name over the stored tables, registered as views under their names. The
tests run the job and the statement over the same small tables and compare.
Shared steps live in ``parts/``; a statement names the parts it reads on a
leading ``-- uses: a, b`` line, and :func:`statement` places them in front as
common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PARTS = _HERE / "parts"


def _read(path: Path) -> str:
    return path.read_text().strip().rstrip(";")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _parts_in_order(text: str, seen: list[str]) -> list[str]:
    for name in _uses(text):
        if name not in seen:
            _parts_in_order(_read(_PARTS / f"{name}.sql"), seen)
            seen.append(name)
    return seen


def statement(name: str) -> str:
    """The complete statement for job ``name``, its parts inlined."""
    return compose(_read(_HERE / f"{name}.sql"))


def compose(body: str) -> str:
    """``body`` with the parts named on its ``-- uses:`` line placed in front as common table expressions."""
    body = body.strip().rstrip(";")
    parts = _parts_in_order(body, [])
    if not parts:
        return body
    ctes = ",\n".join(f"{p} AS (\n{_read(_PARTS / f'{p}.sql')}\n)" for p in parts)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def statements() -> dict[str, str]:
    """Every job that has a statement, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql"))}
