"""DuckDB SQL reference implementations of the predefined queries, used to verify their results.

The statements favour clarity and correctness over speed. ``{{name}}`` inlines another statement as a subquery.
"""

import re
from importlib.resources import files


def duckdb_sql(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its includes expanded recursively."""
    statement = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{duckdb_sql(match[1])})", statement
    )
