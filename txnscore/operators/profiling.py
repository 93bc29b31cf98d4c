"""Profile any table: shape, missing values, distinct counts and most frequent values.

Null and NaN count as missing, but empty strings do not. String comparison is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from txnscore.functions.values import most_frequent, named, nan_to_null, total
from txnscore.plans.scratch import materialize
from txnscore.plans.shapes import unpivot_columns, create_local_table
from txnscore.schema import IDENTIFIERS, numeric_columns, text_columns
from txnscore.session import session_settings

PREVIEW_ROWS = 5
TOP_VALUES = 15
# A counting task holds all its distinct values, and every value in an ID column may be distinct.
CELLS_PER_TASK = 3_000_000


class TextProfile(NamedTuple):
    """Combined results of ``describe_categorical``, ``top_categories`` and ``preview_rows``."""

    summary: DataFrame
    top: DataFrame
    preview: DataFrame


def text_profile(df: DataFrame, columns: Sequence[str]) -> TextProfile:
    """Profile the columns in a single query whose branches reuse the same value counts."""
    counts = value_counts(df, columns)
    branches = {
        "summary": _describe_value_counts(counts),
        "top": _top_n_values(counts, TOP_VALUES, desc("row_count")),
        "least": _top_n_values(counts, PREVIEW_ROWS),
    }
    tagged = (
        branch.withColumn("branch", lit(name)) for name, branch in branches.items()
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    materialized = materialize(
        _summarize_with_bounded_partitions(combined, df, columns)
    )
    summary, top, smallest = (
        materialized.filter(col("branch") == name).select(branch.columns)
        for name, branch in branches.items()
    )
    smallest = smallest.filter(
        col("column_name").isin({df.columns[0]} & set(text_columns(df)))
    )
    return TextProfile(
        _include_empty_columns(columns, summary).fillna(
            0, ["value_count", "distinct_count"]
        ),
        top.filter(col("column_name").isin(text_columns(df, exclude=IDENTIFIERS))),
        _preview(
            df,
            PREVIEW_ROWS,
            [row.category for row in smallest.orderBy("position").collect()],
        ),
    )


def table_overview(
    df: DataFrame, identifiers: Iterable[str] = IDENTIFIERS
) -> DataFrame:
    """Return each column's position, type, role and non-missing count, plus the table's shape."""
    row_count, *counts = df.agg(
        count("*"), *(count(nan_to_null(df, n)) for n in df.columns)
    ).first()
    return build_overview_from_counts(
        df, row_count, dict(zip(df.columns, counts)), identifiers
    )


def build_overview_from_counts(
    df: DataFrame,
    rows: int,
    counts: Mapping[str, int],
    identifiers: Iterable[str] = IDENTIFIERS,
) -> DataFrame:
    """Build a ``table_overview`` from a precomputed row count and per-column non-missing counts."""
    roles = {
        **dict.fromkeys(text_columns(df), "categorical"),
        **dict.fromkeys(numeric_columns(df, booleans=True), "numeric"),
        **dict.fromkeys(identifiers, "identifier"),
    }
    overview_rows = (
        (
            name,
            position,
            data_type,
            roles.get(name, "other"),
            counts[name],
            rows,
            len(counts),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return create_local_table(
        df.sparkSession,
        overview_rows,
        "column_name string, position int, data_type string, column_role string,"
        " value_count bigint, row_count bigint, column_count int",
    )


def preview_rows(df: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first rows sorted by all columns ascending, nulls last.

    An initial scan of only the first column finds an upper bound, so the remaining rows of a wide
    table are filtered out before sorting.
    """
    first_column, smallest_keys = df.columns[0], []
    if first_column in text_columns(df) + numeric_columns(df):
        smallest_keys = (
            df.select(named(first_column).alias("key"))
            .dropna()
            .orderBy("key")
            .take(rows)
        )
    return _preview(df, rows, [key for (key,) in smallest_keys])


def missing_values(overview: DataFrame) -> DataFrame:
    """Rank the ``table_overview`` columns that have missing values by descending missing count."""
    missing_counts = overview.withColumn(
        "missing_count", col("row_count") - col("value_count")
    )
    rank_window = Window.orderBy(desc("missing_count"), "position")
    return missing_counts.filter(col("missing_count") > 0).select(
        "column_name",
        row_number().over(rank_window).alias("position"),
        "missing_count",
        _percent(col("missing_count"), col("row_count")).alias("missing_percent"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and non-missing ``value``, cast to string."""
    numeric_cols = numeric_columns(df)
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    values = {
        name: nan_to_null(df, name) + 0 if name in numeric_cols else named(name)
        for name in columns
    }
    unpivoted = unpivot_columns(df, values, "column_name", "value", "string").filter(
        isnotnull("value")
    )
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the count, distinct count and mode (smallest value on ties) of text columns."""
    columns = text_columns(df) if columns is None else columns
    summary = _summarize_with_bounded_partitions(
        _describe_value_counts(value_counts(df, columns)), df, columns
    )
    return _include_empty_columns(columns, summary).fillna(
        0, ["value_count", "distinct_count"]
    )


def distinct_counts(df: DataFrame, bins: int = 5) -> DataFrame:
    """Return each column's exact distinct count and the resulting binning strategy."""
    grouped = value_counts(df, df.columns).groupBy("column_name")
    summary = _summarize_with_bounded_partitions(
        grouped.agg(count("*").alias("distinct_count")), df, df.columns
    )
    counts = _include_empty_columns(df.columns, summary).fillna(0)
    use_quantile_bins = col("column_name").isin(numeric_columns(df)) & (
        col("distinct_count") > bins
    )
    return counts.withColumn(
        "binning", when(use_quantile_bins, "quantile").otherwise("category")
    )


def top_categories(
    df: DataFrame, columns: Sequence[str] | None = None, top: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent values per non-identifier text column, smallest first on ties.

    Spark applies the limit within each task before the window shuffle, so a high-cardinality
    column doesn't end up in a single task.
    """
    columns = text_columns(df, exclude=IDENTIFIERS) if columns is None else columns
    top_values = _top_n_values(value_counts(df, columns), top, desc("row_count"))
    return _summarize_with_bounded_partitions(top_values, df, columns)


def _summarize_with_bounded_partitions(
    summary: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a ``value_counts`` summary of these columns, materialized eagerly for large inputs.

    Spark sizes tasks by compressed bytes, which expand many times over in a hash table, and never
    adds shuffle partitions. Scan and shuffle partition counts are therefore derived from the cell
    count. Jobs started concurrently in the same session inherit these settings.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(df.count() * len(columns) / CELLS_PER_TASK)
    if min_partitions <= 1:
        return summary
    num_partitions = str(max(min_partitions, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        return materialize(summary)


def _preview(df: DataFrame, rows: int, smallest_keys: Sequence) -> DataFrame:
    """Return the first sorted rows, given the first column's smallest values in ascending order."""
    if len(smallest_keys) == rows > 0:
        df = df.filter(named(df.columns[0]) <= smallest_keys[-1])
    normalized = df.select(*(nan_to_null(df, name).alias(name) for name in df.columns))
    order = [asc_nulls_last(named(name)) for name in df.columns]
    position = row_number().over(Window.orderBy(*order))
    return (
        normalized.orderBy(*order).limit(rows).select(position.alias("position"), "*")
    )


def _describe_value_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name").agg(
        total("row_count").alias("value_count"),
        count("*").alias("distinct_count"),
        most_frequent(col("value"), col("row_count")).alias("top_value"),
        F.max("row_count").alias("top_count"),
    )


def _top_n_values(counts: DataFrame, limit: int, *order: Column) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("column_name").orderBy(*order, "value")
    )
    return (
        counts.withColumn("position", position)
        .filter(col("position") <= limit)
        .select("column_name", "position", col("value").alias("category"), "row_count")
    )


def _include_empty_columns(
    columns: Sequence[str], column_stats: DataFrame
) -> DataFrame:
    """Add a row of nulls for each column absent from ``column_stats`` because it has no values."""
    names_df = create_local_table(
        column_stats.sparkSession, ([c] for c in columns), "column_name string"
    )
    return names_df.join(column_stats, "column_name", "left")


def _percent(part: Column, denominator: Column) -> Column:
    """Compute a percentage rounded half-even to two decimals, using integers to keep ties exact."""
    basis_points = call_function("div", part * 10_000, denominator)
    twice_remainder = 2 * (part * 10_000 % denominator)
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (basis_points % 2 == 1)
    )
    return (basis_points + round_up.cast("int")) / 100
