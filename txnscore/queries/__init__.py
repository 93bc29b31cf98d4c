"""Predefined queries over a directory of the lender's Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job write its
output to a scratch directory and read it back. The ``*_sql`` modules provide equivalent DuckDB SQL
to validate the results independently.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingestion",
    "profiles",
    "features",
    "segments",
    "evidence",
    "preprocessing",
    "evaluation",
    "scoring",
    "streams",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of the modules in ``TOPICS``, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
