"""Registry for looking up runnable queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martworks.plans import (
    catalog,
    drilldowns,
    drills,
    forecasts,
    lineage,
    logs,
    provisioning,
    quality,
    reports,
    runs,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    warehouse,
    reports,
    drilldowns,
    quality,
    forecasts,
    provisioning,
    runs,
    lineage,
    catalog,
    logs,
    streams,
    drills,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
