"""DuckDB SQL reference implementations used to validate job output.

Each package stores its queries in its `sql` folder, one SELECT per file, named after its result. They
read the landing tables as views and share no logic with the Spark code.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def resolve_definitions(name: str) -> dict[str, str]:
    """Return the named query and its transitive dependencies in topological order."""
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if source in _SQL_FILES and source not in dependencies:
            dependencies |= resolve_definitions(source)
    return dependencies | {name: query}


def build_query(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so it reads only the landing tables."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{query})"
        for table, query in resolve_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
