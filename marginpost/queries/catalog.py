"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marginpost.queries import (
    history,
    insights,
    intake,
    messages,
    predictions,
    recipients,
    reports,
    runs,
    streams,
)

_MODULES = (
    runs,
    intake,
    recipients,
    reports,
    messages,
    insights,
    history,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
