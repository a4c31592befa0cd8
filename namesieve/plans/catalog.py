"""Registry of named queries, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from namesieve.plans import (
    alert_review,
    customer_screening,
    entity_history,
    entity_search,
    entity_table,
    learned,
    list_quality,
    payment_screening,
    streams,
)

_MODULES = (
    list_quality,
    entity_table,
    entity_history,
    entity_search,
    customer_screening,
    alert_review,
    payment_screening,
    streams,
    learned,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
