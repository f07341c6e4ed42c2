"""Registry of built-in queries. Each query takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("jobs", "streaming", "plans", "audits", "reports", "models", "steps")


def queries(*packages: str) -> dict[str, Query]:
    """Return the public functions in each package's ``queries`` module, by name. Defaults to ``PACKAGES``."""
    modules = [
        import_module(f"starplate.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
