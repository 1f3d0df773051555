"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    accuracy,
    effects,
    exploration,
    feeds,
    matrices,
    neighborhoods,
    preparation,
    recommendations,
    splitting,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    preparation,
    splitting,
    exploration,
    effects,
    accuracy,
    matrices,
    neighborhoods,
    recommendations,
    feeds,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name."""
    return {
        name: query
        for module in _TOPIC_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
