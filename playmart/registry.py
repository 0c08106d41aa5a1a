"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "artists",
    "marts",
    "plans",
    "serving",
    "quality",
    "streaming",
    "insights",
    "sketches",
    "networks",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name. Each takes ``(spark, data_dir)``."""
    modules = (import_module(f"playmart.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
