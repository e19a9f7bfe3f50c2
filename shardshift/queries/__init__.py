"""Predefined jobs over a folder of Parquet tables. Each is a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shardshift.queries import (
    catalog,
    copies,
    dependencies,
    integrity,
    planning,
    progress,
    risks,
    scripts,
    statistics,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (
            planning,
            risks,
            catalog,
            dependencies,
            scripts,
            copies,
            integrity,
            statistics,
            progress,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
