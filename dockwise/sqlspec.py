"""Reference DuckDB statements that define the expected result of each query.

They are stored in the `sql` folder of the query's package and favour clarity over scalability.
Tests compare Spark's output against them. A `{{name}}` or `{{name(argument)}}` placeholder expands
to the shared fragment `_name.sql`, with the argument substituted for `$1`.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)(?:\(([^{}]*)\))?\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return [name for name in _find_sql_files() if not name.startswith("_")]


def statement(name: str, argument: str = "") -> str:
    """Render a self-contained SQL statement that reads views named after the input tables."""
    template = (
        _find_sql_files()[name].read_text(encoding="utf-8").replace("$1", argument)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({statement('_' + match[1], match[2] or '')})", template
    )
