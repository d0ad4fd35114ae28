"""DuckDB statements stating what queries return, over the landing tables registered as views.

Each ``sql/<query>.sql`` file holds the body of one statement; files whose name
starts with ``_`` hold shared common table expressions that statements use.
Every statement is prefixed with all shared expressions, so it runs on its own.
Times are UTC; DuckDB sessions running these should use the UTC time zone.
"""

from __future__ import annotations

from importlib import resources


def _sql_files() -> dict[str, str]:
    folder = resources.files("ticklake") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


def statements() -> dict[str, str]:
    files = _sql_files()
    shared = [files[k].strip() for k in sorted(files) if k.startswith("_")]
    prefix = "WITH " + ",\n".join(_strip_comments(s) for s in shared) + "\n" if shared else ""
    return {name: prefix + body for name, body in sorted(files.items()) if not name.startswith("_")}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
