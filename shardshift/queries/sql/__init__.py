"""What the queries compute, restated in DuckDB SQL over views named like the tables.

``NAME.sql`` states the query of that name as plainly as SQL allows, with no regard for scale; the tests
compare the two. In a file, ``{{other}}`` stands for the subquery in ``other.sql``. Files that start with
an underscore are shared parts.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_query_sql(name: str) -> str:
    """The self-contained SQL of one query."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return expand_subqueries(text)


def expand_subqueries(text: str) -> str:
    """Replace each ``{{name}}`` in ``text`` by that file's SQL in parentheses."""
    return re.sub(r"\{\{(\w+)\}\}", lambda part: f"(\n{load_query_sql(part[1])})", text)


def list_sql_queries() -> list[str]:
    """The names of the queries that have SQL."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )
