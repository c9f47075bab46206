"""DuckDB reference queries for each job under the default settings. Tests compare job output against them."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED_VIEWS_PATH = _SQL_DIR / "shared_views.sql"


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement per job name. Each queries views named after the input tables."""
    files = (
        file for file in sorted(_SQL_DIR.glob("*.sql")) if file != _SHARED_VIEWS_PATH
    )
    return {
        file.stem: with_shared_views(file.read_text(encoding="utf-8")) for file in files
    }


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions, such as ``kept``, ``clean`` and ``gold``, to the statement."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )
