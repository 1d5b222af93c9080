"""Discover the named queries that run against a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "aislewise.plans.landing",
    "aislewise.plans.supply",
    "aislewise.plans.cart",
    "aislewise.plans.survey",
    "aislewise.plans.segments",
    "aislewise.plans.dashboards",
    "aislewise.streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions of each ``queries`` module, by name."""
    return {
        name: function
        for package in _PACKAGES
        for name, function in vars(import_module(f"{package}.queries")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
