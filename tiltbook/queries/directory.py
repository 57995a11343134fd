"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiltbook.queries import (
    audit,
    contributors,
    countries,
    daily,
    exports,
    factors,
    histories,
    holdings,
    overlap,
    runs,
    scorecards,
    sectors,
    streams,
    styles,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    runs,
    exports,
    holdings,
    contributors,
    daily,
    factors,
    sectors,
    scorecards,
    styles,
    countries,
    histories,
    audit,
    overlap,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
