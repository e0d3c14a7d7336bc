"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output also take a warehouse `root`. If it is omitted, they use a scratch directory that
lasts until the application ends.

Queries that can be expressed in plain SQL have an adjacent `*_SQL` constant with an unoptimized DuckDB reference
implementation. The tests compare each query's output against its reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewloom.queries import (
    facets,
    ingredients,
    models,
    quality,
    reports,
    search,
    statistics,
    tables,
    text,
    updates,
)

_MODULES = (
    tables,
    statistics,
    quality,
    ingredients,
    updates,
    facets,
    text,
    search,
    reports,
    models,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    return (
        not function.__name__.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    )
