"""Reference SQL definitions of the queries, in DuckDB's dialect.

They specify each query's expected result, favoring clarity over scalability, and the tests
validate the Spark jobs against them. In a ``.sql`` file, ``{{ name }}`` includes another file as
a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{ (\w+) \}\}")


def names() -> list[str]:
    """Return the sorted names of all definitions, including shared subqueries."""
    return sorted(_load_sql_sources())


def sql(name: str) -> str:
    """Return a definition's SQL with all includes expanded recursively."""
    return _INCLUDE.sub(lambda match: f"(\n{sql(match[1])})", _load_sql_sources()[name])


@cache
def _load_sql_sources() -> dict[str, str]:
    folders = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
