"""SQL statements that state what some queries return, over the raw tables.

Each ``<query>.sql`` file is plain SQL (DuckDB and Spark dialect overlap)
over the input tables registered as views under their own names. A file
whose first line is ``-- uses: <name>, ...`` reads the results of those
statements under their names; :func:`statement` inlines them as CTEs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def statement(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        used = [u.strip() for u in first.split(":", 1)[1].split(",")]
        ctes = ",\n".join(f"{u} AS ({statement(u)})" for u in used)
        body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
        for start in ("WITH RECURSIVE ", "WITH "):
            if body.lstrip().upper().startswith(start):
                return f"{start}{ctes},\n{body.lstrip()[len(start):]}"
        return f"WITH {ctes}\n{body}"
    return text
