"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from orderwake.queries import (
    analytics,
    facts,
    feed,
    intake,
    loading,
    logs,
    predictions,
    quality,
    state,
    topic,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        intake,
        feed,
        topic,
        facts,
        state,
        loading,
        warehouse,
        quality,
        analytics,
        predictions,
        logs,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def find_query(name: str) -> Query:
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(QUERIES)}")
    return QUERIES[name]
