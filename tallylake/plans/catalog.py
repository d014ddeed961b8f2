"""Registry of the built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import (
    audits,
    customers,
    drops,
    estimates,
    layers,
    repairs,
    reports,
    streams,
    summary,
    upkeep,
)

_MODULES = (
    drops,
    layers,
    summary,
    repairs,
    upkeep,
    streams,
    audits,
    reports,
    customers,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}
