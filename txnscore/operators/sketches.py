"""Approximate profiling with bounded error, for tables too large to profile exactly."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from txnscore.functions.values import as_double, named, to_sql_literal, nan_to_null
from txnscore.operators.distributions import QUARTILES, resolve_columns, numeric_summary
from txnscore.schema import text_columns

# Pre-merge sketches in this many groups so that no single task receives one from every partition.
_MERGE_GROUPS = 256


def approx_describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.0005
) -> DataFrame:
    """Like ``describe_numeric``, but quartiles have a relative rank error up to ``rank_error``."""
    values = {name: as_double(name) for name in resolve_columns(df, columns)}
    return numeric_summary(df, approx_quantiles(df, values, QUARTILES, rank_error))


def approx_quantiles(
    df: DataFrame,
    values: Mapping[str, Column],
    levels: Sequence[Fraction],
    rank_error: float,
) -> dict[str, list[float | None]]:
    """Estimate the quantiles at ``levels`` to within ``rank_error``. Levels 0 and 1 are exact.

    A single pass summarizes each group of partitions as evenly spaced quantiles, which are then
    merged, weighted by count. Each of the two stages gets half of the error budget, and neither
    grows with the table size.
    """
    points = math.ceil(2 / rank_error)
    ranks = expr(
        f"array({', '.join(to_sql_literal((n + 0.5) / points) for n in range(points))})"
    )
    summaries = (
        struct(count(v), F.min(v), F.max(v), percentile_approx(v, ranks, points))
        for v in values.values()
    )
    groups = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(*summaries).collect()
    quantiles = dict.fromkeys(values, [None] * len(levels))
    for index, name in enumerate(values, 1):
        if partials := [group[index] for group in groups if group[index][0]]:
            counts, minimums, maximums, sketches = zip(*partials)
            order = np.argsort(sketches, axis=None)
            cum_weights = np.repeat(counts, points)[order].cumsum()
            indices = order[
                cum_weights.searchsorted(
                    [int(q * int(cum_weights[-1])) for q in levels]
                )
            ]
            extremes = {0: min(minimums), 1: max(maximums)}
            quantiles[name] = list(
                map(extremes.get, levels, np.take(sketches, indices).tolist())
            )
    return quantiles


def approx_distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's exact value count and HyperLogLog distinct count estimate.

    The default precision of 14 bits gives a standard error of 0.8%.
    """
    # Hash the values first: the sketch supports only some types and ignores empty strings.
    values = {name: nan_to_null(df, name) for name in df.columns}
    hashes = df.select(
        *(when(isnotnull(v), xxhash64(v)).alias(n) for n, v in values.items())
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("value_count"))
    return (
        _partial_sketches(hashes, lambda column: hll_sketch_agg(column, precision_bits))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            estimate.alias("distinct_estimate"),
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str] | None = None, support: float = 0.01
) -> DataFrame:
    """Return the frequent values of each string column, with estimated counts.

    A value is frequent if its fraction of the non-null rows exceeds ``support``. The count error
    is well under a quarter of that threshold, so every frequent value is reported and no value
    below half the threshold is.
    """
    columns = text_columns(df) if columns is None else columns
    max_tracked = math.ceil(20 / support)
    top_k = math.ceil(2 / support)

    def build_sketch(column: Column) -> Column:
        return call_function(
            "approx_top_k_accumulate", column.cast("string"), lit(max_tracked)
        )

    merged = expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch")
    return (
        _partial_sketches(df.select(*map(named, columns)), build_sketch)
        .groupBy("column_name")
        .agg(merged, F.sum("value_count").alias("rows"))
        .selectExpr(
            "column_name", "rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(isnotnull("item") & (col("count") > 0.75 * support * col("rows")))
        .selectExpr("column_name", "item AS frequent_value", "count AS count_estimate")
    )


def _partial_sketches(
    df: DataFrame, build_sketch: Callable[[Column], Column]
) -> DataFrame:
    """Return a few ``(column_name, value_count, sketch)`` rows per column, ready to be merged."""
    if not df.columns:
        raise ValueError("There is no column to sketch")
    per_column = (
        struct(
            lit(name).alias("column_name"),
            count(named(name)).alias("value_count"),
            build_sketch(named(name)).alias("sketch"),
        )
        for name in df.columns
    )
    sketches = array(*per_column).alias("sketches")
    partials = (
        df.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(sketches)
        .select("sketches")
    )
    # A global aggregate over zero rows changes no counts, but lists every column for empty input.
    return partials.union(df.filter(lit(False)).agg(sketches)).select(
        inline("sketches")
    )
