"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from proxyledger.learning import queries as learning
from proxyledger.plans import queries as plans
from proxyledger.reports import queries as reports
from proxyledger.security import queries as security
from proxyledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (plans, streaming, reports, security, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
