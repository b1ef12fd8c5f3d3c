"""Load the reference SQL definitions from each package's `sql` directory.

Each file defines a table as simply as possible, in the DuckDB dialect and for the default as-of date,
without optimizing for scale. Tests validate the Spark jobs against them, and they are excluded from the
installed package. A file declares its dependencies in `-- uses:` lines.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all tables that have a SQL definition."""
    return sorted(_load_definitions())


def build_query(name: str, **overrides: str) -> str:
    """Build a single query that computes the table from the source tables. `overrides` replaces CTEs by name."""
    definitions = _load_definitions() | overrides
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{definitions[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _resolve_dependencies(name: str) -> tuple[str, ...]:
    """Return `name` and its transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.*)$", _load_definitions()[name], re.M)
        for dep in line.split(", ")
    ]
    return tuple(
        dict.fromkeys(
            [
                *(
                    upstream
                    for dep in direct_deps
                    for upstream in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
