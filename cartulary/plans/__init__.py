"""Ready-to-run queries. Each takes a SparkSession and the path of an extract or store, and returns a DataFrame.

Queries use the parameters in ``defaults``. Any writes go to a new store in the shared working
directory, never to the input. To use other parameters, call the operator or job directly.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "filing",
    "validation",
    "replay",
    "history",
    "businesses",
    "reporting",
    "legacy",
    "maintenance",
    "queues",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalogue() -> dict[str, Query]:
    """Return all ready-to-run queries, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
    }
