"""Discover the built-in queries and index them by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.queries import (
    arrays,
    exports,
    feeds,
    photos,
    records,
    scoring,
    shaping,
    statistics,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    scoring,
    feeds,
    training,
    records,
    exports,
    shaping,
    statistics,
    arrays,
    photos,
)


def find_queries(modules: Iterable[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Find the public functions defined in the modules that are annotated to return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
