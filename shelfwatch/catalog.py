"""Query registry: discovers the public ``(spark, data_dir)`` functions in ``queries`` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "extraction",
    "plans",
    "ingest",
    "jobs",
    "streaming",
    "history",
    "quality",
    "matching",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"shelfwatch.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
