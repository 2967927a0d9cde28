"""Predefined queries that run each job against a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a new
scratch directory and return the output read back from it. Each function's ``*_SQL`` constant is an
unoptimized reference implementation in DuckDB SQL; the tests assert that both give the same result.
"""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` functions by name, excluding the shared inputs in ``common``."""
    modules = [
        import_module(f"{__name__}.{name}")
        for _, name, _ in pkgutil.iter_modules(__path__)
        if name != "common"
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(signature(member).parameters) == ["spark", "data_dir"]
    }
