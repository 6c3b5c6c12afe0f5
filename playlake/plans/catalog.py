"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playlake.plans import (
    analysis,
    estimates,
    loading,
    models,
    quality,
    ratings,
    reports,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        loading,
        reports,
        quality,
        analysis,
        estimates,
        ratings,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
