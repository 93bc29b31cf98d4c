"""Load raw CSV exports into a typed transaction table and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txnscore.plans.scratch import materialize, scratch_scope
from txnscore.schema import TRANSACTION_COLUMNS
from txnscore.sources import csv_exports
from txnscore.sources.outputs import OutputFolder


@scratch_scope()
def ingest_exports(lines: DataFrame, output: str) -> OutputFolder:
    """Atomically append files that have not been ingested yet to the three tables in ``output``.

    ``transactions`` holds the valid records, ``quarantine`` all other lines with their text and
    status, and ``files`` each file's header validation result. Ingestion is idempotent: files are
    identified by ``file_id``, so reloading one adds no rows.
    """
    folder = OutputFolder(lines.sparkSession, output)
    headers = csv_exports.file_headers(lines)
    if folder.editions:
        headers = headers.join(folder.read("files"), "file_id", "left_anti")
    headers = materialize(headers)
    if folder.editions and headers.isEmpty():
        return folder
    parsed_df = materialize(csv_exports.parse_lines(lines, headers))
    folder.append(
        {
            "transactions": csv_exports.accepted_records(parsed_df),
            "quarantine": csv_exports.quarantined_lines(parsed_df),
            "files": csv_exports.header_report(headers),
        }
    )
    return folder


def read_line_statuses(folder: OutputFolder) -> DataFrame:
    """Return each ingested line with its ``status``; only ``ok`` lines have transaction values."""
    accepted_df = folder.read("transactions").withColumn("status", lit("ok"))
    lines = accepted_df.unionByName(folder.read("quarantine"), allowMissingColumns=True)
    return lines.select("file_id", "line_no", "status", *TRANSACTION_COLUMNS)
