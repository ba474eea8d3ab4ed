"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowgauge.plans import (
    boards,
    cycle_analysis,
    data_quality,
    forecasts,
    live,
    metrics,
    records,
    reports,
    topic_checks,
    workflow,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    metrics,
    reports,
    records,
    live,
    boards,
    cycle_analysis,
    workflow,
    data_quality,
    topic_checks,
    forecasts,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
