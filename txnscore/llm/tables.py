"""DataFrame helpers shared by the corpus operators.

Operators preserve input columns by packing them into a struct, so their names cannot collide with
intermediate columns. An output column replaces any input column with the same name.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from txnscore.functions.values import named
from txnscore.plans.scratch import materialize
from txnscore.plans.skew import fits_broadcast
from txnscore.session import session_settings

ROWS_PER_TASK = 1_000_000

_SALT_BUCKETS = 4096
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several off-heap copies of each text batch are held while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(df: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its upstream shuffle files.

    ``estimated_rows`` is the approximate number of narrow rows in the final stage. If given, the
    output is coalesced so small per-iteration tables don't use as many tasks and files as the
    full corpus.
    """
    spark = df.sparkSession
    if estimated_rows is not None:
        parallelism = spark.sparkContext.defaultParallelism
        df = df.coalesce(max(parallelism, math.ceil(estimated_rows / ROWS_PER_TASK)))
    with session_settings(spark, _WRITE_SETTINGS):
        return materialize(df)


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Return exactly one row per non-null id.

    Rows with a null id are dropped because no result could reference them. For duplicate ids, the
    row with the greatest ``value_col`` is kept, with nulls ranked lowest. Ties are broken
    deterministically by a hash of the whole row.

    Input without duplicates costs one scan of the id column. If the duplicate ids are small enough
    to broadcast, only their rows are shuffled. Otherwise the whole table is shuffled once.
    """
    non_null_df = df.filter(named(id_col).isNotNull())
    packed_df = pack_input_columns(non_null_df, id=named(id_col))
    duplicate_ids = packed_df.groupBy("id").count().filter("count > 1").select("id")
    if not duplicate_ids.count():
        return non_null_df

    def resolve_duplicates(candidates_df: DataFrame) -> DataFrame:
        sort_key = struct(field(value_col), xxhash64(col("row").cast("string")))
        return stored(
            candidates_df.groupBy("id").agg(max_by("row", sort_key).alias("row"))
        )

    duplicate_ids = stored(duplicate_ids)
    if not fits_broadcast(duplicate_ids):
        return unpack_input_columns(resolve_duplicates(packed_df))
    unique_df, duplicates_df = (
        packed_df.join(broadcast(duplicate_ids), "id", how) for how in ("anti", "semi")
    )
    return unpack_input_columns(unique_df).union(
        unpack_input_columns(resolve_duplicates(duplicates_df))
    )


def pack_input_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_cols`` alongside it."""
    row = struct(*map(named, df.columns)).alias("row")
    return df.select(row, *(value.alias(name) for name, value in extra_cols.items()))


def field(name: str) -> Column:
    """Return an input column from the ``row`` struct created by ``pack_input_columns``."""
    return col("row")[name]


def unpack_input_columns(df: DataFrame, /, **output_cols: Column) -> DataFrame:
    """Restore the columns packed by ``pack_input_columns`` and append ``output_cols``."""
    output_names = {name.lower() for name in output_cols}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_names
    ]
    columns = {name: field(name) for name in passthrough_names} | output_cols
    return df.select(*(value.alias(name) for name, value in columns.items()))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], id_col: str, **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row, for groups of any size. Keys must not be null.

    Rows are salted by ``id_col``. Totals are pre-aggregated and replicated once per salt value
    present in the group, so small groups need no extra copies and hot keys are spread across tasks.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(id_col), lit(_SALT_BUCKETS)))
    totals_df = salted_df.groupBy(*keys).agg(
        collect_set("salt").alias("salt"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return salted_df.join(
        totals_df.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")
