"""Catalog of the library's queries and their reference SQL.

A query is a function ``query_NAME(spark, data_dir)`` over a folder of Parquet tables. If its result
can be expressed in SQL, ``NAME.sql`` is stored next to its module. The SQL deliberately favors
simplicity over speed: it runs in DuckDB as an independent check of the Spark code.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PREFIX = "query_"
_ROOT = Path(__file__).parent
_PACKAGES = (
    "analytics",
    "graphs",
    "jobs",
    "metrics",
    "models",
    "plans",
    "sketches",
    "streaming",
)
# A line such as "-- uses: launches, accounts" declares other SQL files as view dependencies.
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Discover all queries over the service's tables and return them keyed by name."""
    queries = {}
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(
            [str(_ROOT / package)], f"{__package__}.{package}."
        ):
            for name, function in vars(importlib.import_module(module.name)).items():
                if name.startswith(_PREFIX) and inspect.isfunction(function):
                    queries[name.removeprefix(_PREFIX)] = function
    return dict(sorted(queries.items()))


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    name = query.__name__.removeprefix(_PREFIX)
    return load_sql(name) if name in _read_sql_files() else None


def load_sql(name: str) -> str:
    """Load ``NAME.sql`` as a single self-contained DuckDB statement."""
    return prepend_views(_read_sql_files()[name])


def prepend_views(statement: str) -> str:
    """Prepend the views that the statement depends on as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{sql})" for view, sql in _resolve_views(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _ROOT.rglob("*.sql")
    }


def _resolve_views(statement: str) -> dict[str, str]:
    """Return the statement's transitive view dependencies in topological order."""
    views: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = _read_sql_files()[name]
            views |= _resolve_views(sql) | {name: sql}
    return views
