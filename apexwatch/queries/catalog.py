"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from apexwatch.queries import (
    addresses,
    certificates,
    corpus,
    daily_jobs,
    exposure,
    history,
    investigations,
    lookups,
    pivots,
    risk,
    snapshots,
    streams,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_FEED_MODULES = (
    history,
    zones,
    snapshots,
    corpus,
    lookups,
    addresses,
    certificates,
    streams,
    daily_jobs,
)
_HUNTING_MODULES = (investigations, pivots, risk, exposure)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_FEED_MODULES, *_HUNTING_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
