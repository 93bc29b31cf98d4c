"""Build the labelled customer modeling table from raw transaction CSVs and write it as CSV."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnscore.functions.times import parse_start_times
from txnscore.operators.segments import DEFAULT_CLUSTERS, modeling_table
from txnscore.plans.concurrency import run_concurrently
from txnscore.plans.scratch import scratch_scope
from txnscore.schema import DEFAULT_SEED, FEATURE_INPUTS
from txnscore.sources.csv_exports import read_exports
from txnscore.sources.outputs import OutputFolder
from txnscore.sources.tables import (
    read_transactions,
    read_written_csv,
    require_parseable_timestamps,
    write_csv,
)


@scratch_scope()
def build_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    time_format: str | None = None,
) -> DataFrame:
    """Build, write and return the modeling table from the CSV files at ``source``.

    Each file is parsed using its own header. ``output`` is overwritten with a new version holding
    ``modeling_table``, ``refused_files`` (rejected files and their missing columns) and
    ``unreadable_lines`` (invalid lines from the other files, with the reason). ``Value`` must be
    an integer. If every file is rejected, the job fails and reports the missing columns.
    """
    records, rejected_lines, rejected_files = read_exports(
        spark, source, FEATURE_INPUTS
    )
    modeling_df = modeling_table(
        parse_start_times(records, time_format), n_clusters, seed
    )
    invalid_lines = rejected_lines.filter("status != 'missing_columns'")
    return _publish(
        modeling_df,
        {"refused_files": rejected_files, "unreadable_lines": invalid_lines},
        output,
    )


@scratch_scope()
def build_training_set(
    spark: SparkSession,
    source: str,
    output: str,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    time_format: str | None = None,
) -> DataFrame:
    """Build the modeling table like ``build_dataset``, but with the training job's reader.

    ``Value`` may be decimal, and invalid lines are written to ``rejected_lines``. The job fails if
    any file is rejected or no timestamp can be parsed.
    """
    records, quarantine_tables = read_transactions(spark, source, time_format, "csv")
    modeling_df = modeling_table(
        require_parseable_timestamps(records), n_clusters, seed
    )
    return _publish(modeling_df, quarantine_tables, output)


def _publish(
    modeling_df: DataFrame, reports: Mapping[str, DataFrame], output: str
) -> DataFrame:
    spark = modeling_df.sparkSession
    tables = {"modeling_table": modeling_df, **reports}
    with OutputFolder(spark, output).new_edition() as version:
        writes = (
            partial(write_csv, df, f"{version.path}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, writes)
    return read_written_csv(spark, f"{version.path}/modeling_table", modeling_df.schema)
