"""Queries on raw CSV exports, stored one line per row in ``export_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.jobs.ingest import ingest_exports, read_line_statuses
from txnscore.plans.scratch import new_scratch_path
from txnscore.sources import csv_exports
from txnscore.sources.tables import load_table


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports into a typed table, quarantine invalid lines and return each line's status."""
    lines = load_table(spark, data_dir, "export_lines")
    return read_line_statuses(ingest_exports(lines, new_scratch_path(spark)))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and report any missing required columns."""
    lines = load_table(spark, data_dir, "export_lines")
    return csv_exports.header_report(csv_exports.file_headers(lines))


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values."""
    return csv_exports.inferred_types(load_table(spark, data_dir, "export_lines"))
