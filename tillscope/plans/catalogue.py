"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import (
    customers,
    estimates,
    funnels,
    journeys,
    loading,
    models,
    nightly,
    reports,
    revenue,
    streams,
    users,
)

_TOPICS = (
    loading,
    funnels,
    revenue,
    journeys,
    customers,
    users,
    estimates,
    models,
    reports,
    nightly,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A query function with its description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def catalogue() -> dict[str, Query]:
    """Return every public ``(spark, data_dir)`` query in the topic modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
