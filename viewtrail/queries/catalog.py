"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewtrail.queries import (
    audits,
    cleaning,
    metrics,
    models,
    monitoring,
    series,
    sessions,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    cleaning,
    sessions,
    warehouse,
    metrics,
    monitoring,
    audits,
    series,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for module in TOPIC_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
