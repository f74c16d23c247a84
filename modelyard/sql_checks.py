"""Plain DuckDB SQL for what the jobs compute, written independently of them so tests can compare.

A job's statement is the ``.sql`` file of its name beside its module, and reads the input tables by
their names. ``{{step}}`` in it stands for the subquery in ``operators/sql/step.sql``.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SQL_STEPS_DIR = PACKAGE_DIR / "operators" / "sql"
STEP_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in PACKAGE_DIR.rglob("*.sql")
        if path.parent != SQL_STEPS_DIR
    }


def _expand_sql_template(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return STEP_PLACEHOLDER_PATTERN.sub(
        lambda step: f"(\n{_expand_sql_template(SQL_STEPS_DIR / f'{step[1]}.sql')})",
        text,
    )


def list_sql_jobs() -> list[str]:
    return sorted(_find_sql_files())


def load_sql(name: str) -> str:
    """A job's statement, with all its steps filled in."""
    return _expand_sql_template(_find_sql_files()[name])
