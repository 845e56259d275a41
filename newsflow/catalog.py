"""Registry of batch queries by name. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "monitoring",
    "features",
    "reports",
    "signals",
    "markets",
    "networks",
    "sketches",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's `queries` module, in definition order."""
    module = import_module(f"newsflow.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
