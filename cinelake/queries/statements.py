"""Equivalent DuckDB SQL over the input tables for the exact (non-approximate) queries.

`sql/<query>.sql` is a single SELECT. It may reference other queries and the subqueries in
`sql/shared/` by name. A first line like `-- Read raw_rows from catalog_upsert.` overrides the
source of one of those subqueries.
"""

import re
from functools import cache
from importlib.resources import files

_SOURCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_SOURCE_OVERRIDE_PATTERN = re.compile(r"-- Read (\w+) from (\w+)\.")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(_load_sql_files("sql"))


def build_statement(name: str) -> str:
    """Build a SQL statement for the query `name` that depends only on the input tables."""
    return prepend_dependencies(_load_sql_files("sql")[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the transitive dependencies of `query` as CTEs."""
    sql_by_name = {**_load_sql_files("sql"), **_load_sql_files("sql/shared")}
    if override := _SOURCE_OVERRIDE_PATTERN.match(query):
        sql_by_name[override[1]] = f"SELECT * FROM {override[2]}\n"
    ctes = []

    def collect_ctes(sql: str) -> None:
        for source in _SOURCE_PATTERN.findall(sql):
            if source_sql := sql_by_name.pop(source, None):
                collect_ctes(source_sql)
                ctes.append(f"{source} AS (\n{source_sql})")

    collect_ctes(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"


@cache
def _load_sql_files(folder: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in (files(__package__) / folder).iterdir()
        if entry.name.endswith(".sql")
    }
