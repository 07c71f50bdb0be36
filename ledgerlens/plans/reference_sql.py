"""Plain-SQL definitions of the jobs, used by the tests as an independent
check: each ``sql/<name>.sql`` file is a query over the raw tables (and the
core table definitions in ``sql/core_tables.sql``) that states what the job
of the same name returns."""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The full SQL text (core tables as CTEs, then the query) for ``name``."""
    core = _strip_comments((_DIR / "core_tables.sql").read_text())
    body = _strip_comments((_DIR / f"{name}.sql").read_text()).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {core},\n{body[5:]}"
    return f"WITH {core}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != "core_tables")
