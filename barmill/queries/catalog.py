"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barmill.queries import (
    audits,
    checks,
    delivery,
    extraction,
    loading,
    markets,
    marts,
    metrics,
    models,
    reports,
    series,
    streams,
)

_QUERY_MODULES = (
    extraction,
    loading,
    marts,
    metrics,
    reports,
    checks,
    delivery,
    audits,
    series,
    markets,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
