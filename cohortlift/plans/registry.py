"""Discovery of named queries and their SQL definitions."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

from cohortlift import plans


@cache
def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [
        import_module(f"{package}.queries") for package in _list_topic_packages()
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name, including shared fragments that are not named queries."""
    files = (
        file
        for package in _list_topic_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def get_query_sql(name: str) -> str:
    """Return a query's SQL, fully expanded so that it references only source tables."""
    return expand_sql(sql_files()[name])


def expand_sql(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with that name's SQL definition as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{get_query_sql(match[1])})", sql)


def _list_topic_packages() -> list[str]:
    return [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module.ispkg
    ]
