"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

In the SQL files, `@other` expands to the query `other`. `@other(step = relation)` does the same,
but substitutes `relation` for references to the query `step` within it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
_QUERY_REFERENCE_PATTERN = re.compile(r"@(\w+)(?:\((\w+) = (\w+)\))?")


def names() -> list[str]:
    """Return the names of the queries that have a SQL file."""
    return list(_SQL_FILES)


def render_sql(name: str, **overrides: str) -> str:
    """Render the complete SQL for a query, which expects views named after the source tables."""

    def expand_reference(match: re.Match) -> str:
        query_name, step, relation = match.groups()
        nested_overrides = overrides | ({step: relation} if step else {})
        return (
            overrides.get(query_name)
            or f"(\n{render_sql(query_name, **nested_overrides)})"
        )

    return _QUERY_REFERENCE_PATTERN.sub(
        expand_reference, _SQL_FILES[name].read_text(encoding="utf-8")
    )
