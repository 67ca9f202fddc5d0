"""Simple DuckDB SQL equivalents of the queries with exact results, used as a reference in tests.

The statements reference the input tables by name. A ``${name}`` placeholder expands to another
statement, from this directory or from ``shared``, as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query ``name`` has an exact SQL equivalent."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Load the SQL equivalent of the query ``name``, expanding placeholders recursively."""
    path = f"{name}.sql" if has_equivalent_sql(name) else f"shared/{name}.sql"
    template = files(__name__).joinpath(path).read_text()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
