"""Batch table readers and writers.

A path can be a file, nested folders or a glob. The format is inferred from file extensions unless
specified.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from txnscore.functions.csv_text import field_value
from txnscore.functions.times import start_timestamp, parse_start_times
from txnscore.functions.values import named
from txnscore.plans.skew import repartition_small_scan
from txnscore.schema import (
    FEATURE_INPUTS,
    UnusableInputError,
    require_columns,
    with_standard_names,
)
from txnscore.sources import csv_exports
from txnscore.sources.outputs import OutputFolder

_TEXT_FORMATS = {
    "csv": re.compile(r"\.csv(\.\w+)?$", re.IGNORECASE),
    "json": re.compile(r"\.(jsonl?|ndjson)(\.\w+)?$", re.IGNORECASE),
}
# Use standard CSV quoting and preserve whitespace; Spark's defaults backslash-escape and trim.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class TransactionReadResult(NamedTuple):
    """Parsed transactions in ``records`` and quarantine tables, keyed by name, in ``set_aside``."""

    records: DataFrame
    set_aside: dict[str, DataFrame]


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a named Parquet table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_table(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a table from ``csv`` files, the ingest job's output folder, or ``parquet`` files."""
    is_csv = (file_format or _detect_format(spark, path)) == "csv"
    return with_standard_names(
        read_csv(spark, path) if is_csv else _read_ingested_or_parquet(spark, path)
    )


def read_transactions(
    spark: SparkSession,
    path: str,
    time_format: str | None = None,
    file_format: str | None = None,
    skip_refused: bool = False,
) -> TransactionReadResult:
    """Read transactions from any source ``read_table`` supports and validate required columns.

    ``time_format`` is a datetime pattern for timestamps that aren't ISO 8601. For CSV input,
    ``Value`` may be any decimal number, and the quarantine tables ``rejected_lines`` and
    ``refused_files`` are returned for the job to write. A CSV file missing required columns raises
    an error unless ``skip_refused`` is set.
    """
    if (file_format or _detect_format(spark, path)) != "csv":
        df = require_columns(
            with_standard_names(_read_ingested_or_parquet(spark, path))
        )
        return TransactionReadResult(parse_start_times(df, time_format), {})
    records, rejected_lines, rejected_files = csv_exports.read_exports(
        spark, path, FEATURE_INPUTS, "double"
    )
    if not skip_refused:
        csv_exports.require_accepted(rejected_files)
    quarantine_tables = {
        "rejected_lines": rejected_lines,
        "refused_files": rejected_files,
    }
    return TransactionReadResult(
        parse_start_times(records, time_format), quarantine_tables
    )


def require_parseable_timestamps(transactions: DataFrame) -> DataFrame:
    """Return the input, or raise if no timestamp is parseable, since recency needs at least one."""
    if transactions.filter(isnotnull(start_timestamp(transactions))).isEmpty():
        raise UnusableInputError(
            "No transaction time is readable; give the right time format"
        )
    return transactions


def read_requests(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read scoring requests from ``parquet``, or from ``json`` files with one ``body`` per line.

    Requests from JSON Lines files are identified by ``file_id`` and ``line_no``.
    """
    if (file_format or _detect_format(spark, path)) != "json":
        return repartition_small_scan(spark.read.parquet(str(path)))
    lines = csv_exports.read_lines(spark, path).filter(F.col("line_text") != "")
    return lines.withColumnRenamed("line_text", "body")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with identical headers, inferring each column's type from all its values.

    Spark's schema inference supports only one null token, so a single ``NA`` would cause a numeric
    column to be read as strings.
    """
    raw_df = spark.read.csv(
        str(path), enforceSchema=False, recursiveFileLookup=True, **_CSV_DIALECT
    )
    string_columns = {name: field_value(named(name)) for name in raw_df.columns}
    inferred_types = raw_df.agg(
        *map(csv_exports.narrowest_type, string_columns.values())
    ).first()
    columns_with_types = zip(string_columns.items(), inferred_types)
    return raw_df.select(
        *(
            col.cast(dtype or "string").alias(name)
            for (name, col), dtype in columns_with_types
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new folder. Nulls are empty fields; empty strings are quoted."""
    df.write.csv(path, lineSep="\n", **_CSV_DIALECT)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read back the output of ``write_csv`` with every value unchanged."""
    # Empty fields are always null; an unused null token stops quoted empty strings becoming null.
    options = {"multiLine": True, "lineSep": "\n", "nullValue": "\0", **_CSV_DIALECT}
    return spark.read.csv(path, schema=schema, **options)


def _read_ingested_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    folder = OutputFolder(spark, path)
    return (
        folder.read("transactions")
        if folder.editions
        else spark.read.parquet(str(path))
    )


def _detect_format(spark: SparkSession, path: str) -> str:
    files = spark.read.text(str(path), recursiveFileLookup=True).inputFiles()
    formats = (
        name
        for name, pattern in _TEXT_FORMATS.items()
        if any(map(pattern.search, files))
    )
    return next(formats, "parquet")
