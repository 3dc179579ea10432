"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each statement lives in a ``.sql`` file beside the operator module it checks and reads
the stored tables as views named after them. ``{name}`` stands for the result of another statement.
Tests compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def all_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    stored = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

    def whole(text: str) -> str:
        for name in stored:
            if f"{{{name}}}" in text:
                text = text.replace(f"{{{name}}}", f"({whole(stored[name])})")
        return text

    return {name: whole(text) for name, text in stored.items()}
