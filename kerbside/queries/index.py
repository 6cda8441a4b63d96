"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import (
    audits,
    checks,
    gold,
    loads,
    monitoring,
    runs,
    silver,
    streams,
    travel,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (runs, loads, silver, gold, checks, monitoring, audits, travel, streams)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
