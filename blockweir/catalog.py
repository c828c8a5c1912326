"""Catalog of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "analytics",
    "blocks",
    "chain",
    "jobs",
    "monitoring",
    "plans",
    "quality",
    "sinks",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return every public function with the signature `(spark, data_dir)` in the packages' `queries` modules."""
    return {
        name: function
        for package in PACKAGES
        for name, function in inspect.getmembers(
            import_module(f"blockweir.{package}.queries"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
