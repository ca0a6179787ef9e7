"""Assemble the `.sql` files next to the queries into statements that DuckDB can run.

A file declares its dependencies on other files with a `-- uses: first, second` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql_files()[name], re.MULTILINE)
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return [*dict.fromkeys(dependencies), name]


def names() -> list[str]:
    """Return the names of all specifications, including intermediate ones that no query returns."""
    return sorted(_read_sql_files())


def build_specification_sql(name: str) -> str:
    """Build a single SQL statement that computes `name` from views of the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM {name}"
