"""Predefined queries over a folder of tables. Each is a function of ``(spark, folder)`` that returns a DataFrame.

Queries that run a job use a new store in the cluster's shared folder and report its resulting contents,
so they are a safe way to preview a job's effect on a snapshot.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and inspect.getfullargspec(function).args[:2] == ["spark", "folder"]
    }
