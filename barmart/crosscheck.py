"""Independent DuckDB SQL reference implementations for cross-checking query results.

A query's reference SQL is in ``sql/NAME.sql`` next to its module. A ``{{name}}`` placeholder
expands to another statement as a subquery; shared statements are in ``operators/sql/shared``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Check whether the query function ``name`` has a reference SQL file."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a statement with placeholders expanded. It reads views named after the input tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
