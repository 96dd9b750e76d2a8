"""Lookup of built-in queries and their equivalent SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    bars,
    dashboard,
    ingestion,
    microstructure,
    models,
    monitoring,
    sessions,
    signals,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    bars,
    dashboard,
    storage,
    sessions,
    monitoring,
    signals,
    microstructure,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def duckdb_sql(name: str) -> str | None:
    """Return a query's self-contained DuckDB SQL over the input tables, or None if it has no SQL file.

    A file may start with a `-- uses: a, b` header to include other SQL files as CTEs with those names.
    """
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    if not (header := re.match(r"-- uses: (.+)\n", sql)):
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{duckdb_sql(dependency)})"
        for dependency in header[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[header.end() :]})\n"
