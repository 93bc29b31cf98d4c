"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of each column expression often takes longer than the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cross-validation folds and iterative passes repeat query plans and can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Training runs hundreds of short jobs, each allocating a few full blocks for tiny broadcasts.
    "spark.broadcast.blockSize": "512k",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the defaults."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("txnscore").config(map=merged_settings)
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
