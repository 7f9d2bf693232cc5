"""Entry points for every job, grouped by topic. Each takes a SparkSession and a data directory.

The data directory holds the source tables as NAME.parquet. Each query computes its result from
these and writes only to scratch space. To run on published tables or to persist the output, call
the underlying operator or job directly.

Each topic includes equivalent DuckDB SQL statements that serve as the reference in tests;
see `plain_sql`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    topics = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    )
    modules = (import_module(f"{__name__}.{topic}") for topic in topics)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
