"""Registry of named queries: jobs that read a directory of tables and can be run by name.

Queries expressible in plain SQL have a reference statement in their package's ``sql`` directory.
These statements target DuckDB, so the tests can validate each query against a second engine.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("tillstream.plans", "tillstream.streaming", "tillstream.models")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a ``(spark, data_dir)`` function as a query under its function name."""
    _QUERIES[function.__name__] = function
    return function


def named_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def sql_statement(name: str) -> str | None:
    """Load the named SQL file, if any, inlining each ``{{other}}`` file reference as a subquery."""
    for package in _PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{sql_statement(match[1])})",
                template,
            )
    return None
