"""Running totals and ranks over windows that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    rank,
    spark_partition_id,
    when,
)

from txnscore.plans.scratch import materialize
from txnscore.plans.skew import join_lookup

ONE_TASK_ROWS = 1_000_000
RANGE = "_range"


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the ascending partition ID as column ``RANGE``.

    Partitions are roughly equal in size. Their boundaries are nondeterministic, so read the
    result only once or materialize it.
    """
    return df.repartitionByRange(*order).withColumn(RANGE, spark_partition_id())


def exclusive_running_sum(weight: Column | str, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of an ordered window; the first row gets 0."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(weight).over(preceding_window), lit(0))


def with_exclusive_running_sum(
    df: DataFrame, name: str, weight: Column, keys: Sequence[str], order: str
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows with the same ``keys``, in ``order``.

    ``df`` must be materialized, with no ties in ``order`` within a group. Large inputs are summed
    per range partition, then offset by the totals of the preceding partitions.
    """
    if df.count() <= ONE_TASK_ROWS:
        return df.withColumn(
            name,
            exclusive_running_sum(weight, Window.partitionBy(*keys).orderBy(order)),
        )
    partitioned_df = materialize(partition_by_range(df, [*keys, order]))
    offset = exclusive_running_sum("_weight", Window.partitionBy(*keys).orderBy(RANGE))
    offsets_df = (
        partitioned_df.groupBy(*keys, RANGE)
        .agg(F.sum(weight).alias("_weight"))
        .select(*keys, RANGE, offset.alias("_offset"))
    )
    local_sum = exclusive_running_sum(
        weight, Window.partitionBy(*keys, RANGE).orderBy(order)
    )
    joined_df = partitioned_df.join(offsets_df, [*keys, RANGE])
    return joined_df.select(*df.columns, (col("_offset") + local_sum).alias(name))


def average_rank(value: Column, keys: Sequence[str] = ()) -> Column:
    """Return the 1-based ascending rank within a group small enough for a single task.

    Ties get the average of their ranks. Nulls get a null rank and do not affect other ranks.
    """
    window = Window.partitionBy(*keys).orderBy(value.asc_nulls_last())
    return when(isnotnull(value), (rank().over(window) + count("*").over(window)) / 2)


def with_average_ranks(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add a global ``average_rank`` per entry of ``values`` to a materialized table of any size."""
    if df.count() <= ONE_TASK_ROWS:
        return df.withColumns(
            {name: average_rank(value) for name, value in values.items()}
        )
    ranked_df = df
    for name, value in values.items():
        counts = materialize(df.groupBy(value.alias("_value")).count().dropna())
        ranks = with_exclusive_running_sum(
            counts, "_before", col("count"), [], "_value"
        ).select("_value", (col("_before") + (col("count") + 1) / 2).alias(name))
        keyed_df = ranked_df.withColumn("_value", value)
        ranked_df = join_lookup(keyed_df, materialize(ranks), "_value", "left").drop(
            "_value"
        )
    return ranked_df
