"""Profile a table before modeling and write the tables for an exploratory data analysis report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txnscore.operators import distributions, profiling
from txnscore.operators.features import compute_customer_measures
from txnscore.plans.concurrency import run_concurrently
from txnscore.plans.scratch import scratch_scope
from txnscore.plans.shapes import create_local_table
from txnscore.schema import RFM, find_missing_columns, numeric_columns
from txnscore.sources.outputs import OutputFolder

_SUMMARY_SCHEMA = (
    "column_name string, kind string, value_count bigint, missing_count bigint,"
    " distinct_count bigint, top_value string, top_count bigint,"
    " mean double, std double, min double, q1 double, median double, q3 double, max double"
)


@scratch_scope()
def write_report(df: DataFrame, output: str) -> OutputFolder:
    """Profile ``df`` and overwrite the report in ``output``, with one Parquet table per section.

    ``summary`` has one row per column: moments and quartiles for numeric columns, distinct counts
    and top values for the rest. ``skipped`` lists the sections that the schema doesn't support,
    with the reason.
    """
    spark = df.sparkSession
    skipped = _unsupported_sections(df)
    numeric_cols = numeric_columns(df)
    text_stats, numeric_stats, sections = run_concurrently(
        spark,
        [
            partial(
                profiling.text_profile,
                df,
                [c for c in df.columns if c not in numeric_cols],
            ),
            lambda: distributions.numeric_profile(df) if numeric_cols else None,
            lambda: {} if "rfm_summary" in skipped else _customer_sections(df),
        ],
    )
    column_stats = [
        row.asDict() | {"kind": "text"} for row in text_stats.summary.collect()
    ]
    if numeric_stats:
        column_stats += [
            row.asDict() | {"kind": "numeric"}
            for row in numeric_stats.summary.collect()
        ]
        sections |= {
            "numeric_histograms": numeric_stats.histograms,
            "boxplot_stats": numeric_stats.boxes,
        }
    if "correlation_matrix" not in skipped:
        sections["correlation_matrix"] = distributions.correlation_matrix(df)

    row_count = numeric_stats.row_count if numeric_stats else df.count()
    counts = {stats["column_name"]: stats["value_count"] for stats in column_stats}
    overview = profiling.build_overview_from_counts(df, row_count, counts)
    fields = StructType.fromDDL(_SUMMARY_SCHEMA).names
    summary = create_local_table(
        spark, (map(stats.get, fields) for stats in column_stats), _SUMMARY_SCHEMA
    )
    sections |= {
        "summary": summary.withColumn("missing_count", row_count - col("value_count")),
        "table_overview": overview,
        "missing_values": profiling.missing_values(overview),
        "preview_rows": text_stats.preview,
        "top_categories": text_stats.top,
        "skipped": create_local_table(
            spark, skipped.items(), "section string, reason string"
        ),
    }
    folder = OutputFolder(spark, output)
    folder.replace(sections)
    return folder


def customer_profile(transactions: DataFrame) -> DataFrame:
    """Materialize each customer's recency, frequency, monetary value and net amount."""
    return compute_customer_measures(transactions, spending=["total_amount"]).select(
        *RFM, "total_amount"
    )


def rfm_summary(customers: DataFrame) -> DataFrame:
    """Compute summary statistics for each measure returned by ``customer_profile``."""
    return _rename_measure_columns(distributions.describe_numeric(customers))


def rfm_histograms(customers: DataFrame) -> DataFrame:
    """Compute histograms of customer recency, frequency and monetary value."""
    return _rename_measure_columns(distributions.histograms(customers, RFM))


def _customer_sections(transactions: DataFrame) -> dict[str, DataFrame]:
    customers = customer_profile(transactions)
    return {
        "rfm_summary": rfm_summary(customers),
        "rfm_histograms": rfm_histograms(customers),
    }


def _rename_measure_columns(df: DataFrame) -> DataFrame:
    renames = {
        "column_name": "measure",
        "value_count": "customers",
        "row_count": "customers",
    }
    return df.withColumnsRenamed(renames)


def _unsupported_sections(df: DataFrame) -> Mapping[str, str]:
    reasons = {}
    numeric_cols = numeric_columns(df)
    if not numeric_cols:
        reasons |= dict.fromkeys(
            ("numeric_histograms", "boxplot_stats"), "no numeric column"
        )
    if len(numeric_cols) < 2:
        reasons["correlation_matrix"] = "fewer than two numeric columns"
    if missing_cols := find_missing_columns(df):
        reason = f"absent columns: {', '.join(missing_cols)}"
        reasons |= dict.fromkeys(("rfm_summary", "rfm_histograms"), reason)
    return reasons
