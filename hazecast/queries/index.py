"""Registry of the predefined queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazecast.queries import (
    archive,
    baselines,
    checkpoints,
    networks,
    reports,
    series,
    streams,
    training,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect every public function in the query modules that returns a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            archive,
            series,
            baselines,
            networks,
            checkpoints,
            training,
            reports,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation == "DataFrame"
    }
