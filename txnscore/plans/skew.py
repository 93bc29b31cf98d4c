"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from txnscore.functions.values import named
from txnscore.plans.abbreviations import DictionaryEncoder
from txnscore.plans.scratch import materialize
from txnscore.plans.shapes import create_literal_table
from txnscore.sources.files import HadoopPath

Summary = Callable[[DataFrame], DataFrame]

HOT_KEY_ROWS = 250_000
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 2**20
LOOKUP_ROWS_PER_TASK = 100_000

_INLINE_KEYS = 1000
_SIGHTINGS = 100
_SALTS = 1024
_STREAM_SALTS = 16
# Spark's default minimum file split size.
_LEAST_SPLIT_BYTES = 4 * 2**20


def find_hot_keys(
    df: DataFrame, key: str, hot_rows: int | None = None
) -> DataFrame | None:
    """Return the keys, including null, with too many rows for one task, or None if there are none.

    The threshold is approximately ``hot_rows`` (default ``HOT_KEY_ROWS``), estimated from a sample.
    Sampling only affects the execution strategy for a key: every row is processed and the result
    is the same either way.
    """
    hot_rows = hot_rows or HOT_KEY_ROWS
    sampled_keys = df.select(key).sample(min(1.0, _SIGHTINGS / hot_rows), seed=0)
    frequent_keys = (
        sampled_keys.groupBy(key)
        .count()
        .filter(col("count") >= min(_SIGHTINGS, hot_rows))
    )
    hot_keys = frequent_keys.select(
        col(key).alias("_hot_key"), lit(True).alias("_is_hot")
    )
    key_rows = hot_keys.take(_INLINE_KEYS + 1)
    if len(key_rows) > _INLINE_KEYS:
        return materialize(hot_keys)
    return (
        create_literal_table(df.sparkSession, key_rows, hot_keys.schema.simpleString())
        if key_rows
        else None
    )


def summarize_by_key(
    df: DataFrame,
    key: str,
    ordinary: Summary,
    hot: Summary,
    hot_rows: int | None = None,
) -> DataFrame:
    """Aggregate hot and non-hot keys separately, using two functions that must be equivalent.

    ``ordinary`` receives rows already partitioned by key, so its per-key operations need no further
    shuffle. ``hot`` receives the unshuffled rows of the hot keys and must pre-aggregate them.
    """
    hot_keys = find_hot_keys(df, key, hot_rows)
    if hot_keys is None:
        return ordinary(df.repartition(key))
    flagged_df = _with_is_hot(df, key, hot_keys)
    non_hot_df, hot_df = (
        flagged_df.filter(condition).drop("_is_hot")
        for condition in ("NOT _is_hot", "_is_hot")
    )
    return ordinary(non_hot_df.repartition(key)).unionByName(hot(hot_df))


def aggregate_keys_sequentially(
    df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row of plain aggregates per key, one key at a time. Use only for non-hot keys.

    Unlike a window, ``groupBy`` would hold buffers for many keys at once and serialize each between
    partial and final aggregation. That doubles the work for object buffers like those of ``mode``.
    """
    # Sorting by a hash first is much faster than sorting IDs that share a common prefix.
    key_window = Window.partitionBy("_hash", key).orderBy("_hash")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = (
        aggregate.over(unbounded_window).alias(name)
        for name, aggregate in aggregates.items()
    )
    return (
        df.withColumn("_hash", xxhash64(key))
        .select(key, *columns, row_number().over(key_window).alias("_place"))
        .filter("_place = 1")
        .drop("_place")
    )


def has_low_parallelism(scan: DataFrame) -> bool:
    """Return whether the input file splits would occupy at most half of the cores.

    Uses only file metadata and does not execute the plan.
    """
    spark = scan.sparkSession
    files = scan.inputFiles()
    half_cores = spark.sparkContext.defaultParallelism // 2
    if not 0 < len(files) <= half_cores:
        return False
    file_sizes = (HadoopPath(spark, unquote(uri)).size() for uri in files)
    return (
        sum(math.ceil(size / _LEAST_SPLIT_BYTES) for size in file_sizes) <= half_cores
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores for expensive per-row work, only if it has few splits."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if has_low_parallelism(scan) else scan


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is within the broadcast row and size limits."""
    row_count, size_bytes = df.selectExpr(
        "count(*)", "sum(octet_length(string(struct(*))))"
    ).first()
    return row_count <= BROADCAST_ROWS and (size_bytes or 0) <= BROADCAST_BYTES


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    categories: Sequence[str] = (),
) -> DataFrame:
    """Join (``inner`` or ``left``) skewed facts to a stored lookup table with one row per key.

    A small lookup is broadcast. Otherwise both sides are shuffled, with hot keys salted and their
    lookup rows replicated per salt. A stream's hot keys can't be known in advance, so all its keys
    are salted, using fewer salts.

    ``categories`` lists low-cardinality string columns of batch facts to dictionary-encode for the
    shuffle. Encoding takes an extra pass over those columns and does not change the result.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    columns_to_encode = [name for name in categories if name != key]
    encoder = DictionaryEncoder(facts, columns_to_encode) if columns_to_encode else None
    if facts.isStreaming:
        facts, lookup = (
            side.withColumn("_is_hot", lit(True)) for side in (facts, lookup)
        )
    elif (hot_keys := find_hot_keys(facts, key)) is not None:
        facts, lookup = (_with_is_hot(side, key, hot_keys) for side in (facts, lookup))
    else:
        return _shuffled_join(facts, lookup, [key], how, encoder)
    num_salts = when(
        col("_is_hot"), _STREAM_SALTS if facts.isStreaming else _SALTS
    ).otherwise(1)
    salted = _with_salt(facts, num_salts).drop("_is_hot")
    replicated = _replicate_per_salt(lookup, num_salts).drop("_is_hot")
    return _shuffled_join(salted, replicated, [key, "_salt"], how, encoder).drop(
        "_salt"
    )


def _shuffled_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    encoder: DictionaryEncoder | None,
) -> DataFrame:
    if encoder is None:
        return facts.join(lookup, keys, how)
    # Spark sizes tasks by compressed bytes, so encoding would make a sort-merge join buffer more
    # rows. A shuffle hash join streams the facts against a lookup partition of bounded size.
    shuffle_partitions = int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions, math.ceil(lookup.count() / LOOKUP_ROWS_PER_TASK)
    )
    facts, lookup = (
        side.repartition(num_partitions, *keys)
        for side in (encoder.shorten(facts), lookup)
    )
    return encoder.expand(facts.join(lookup.hint("shuffle_hash"), keys, how))


def _with_is_hot(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``_is_hot`` by joining the hot ``keys``; salt all rows if ``keys`` can't be broadcast."""
    key_matches = col(key).eqNullSafe(col("_hot_key"))
    if fits_broadcast(keys):
        joined = df.join(broadcast(keys), key_matches, "left")
    else:
        replicated_keys = _replicate_per_salt(keys, lit(_SALTS)).withColumnRenamed(
            "_salt", "_copy"
        )
        salted = _with_salt(df, lit(_SALTS))
        joined = salted.join(
            replicated_keys, key_matches & expr("_salt = _copy"), "left"
        )
    return joined.select(*map(named, df.columns), isnotnull("_is_hot").alias("_is_hot"))


def _with_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    # Unlike a random salt, a hash of the row and its input partition ID is deterministic across
    # task retries. The partition ID also spreads out exact duplicates.
    hashable_columns = (
        named(name) for name, data_type in df.dtypes if _is_hashable(data_type)
    )
    salt = pmod(xxhash64(*hashable_columns, spark_partition_id()), num_salts)
    return df.withColumn("_salt", salt.cast("int"))


def _replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))


def _is_hashable(data_type: str) -> bool:
    return "map<" not in data_type and "variant" not in data_type
