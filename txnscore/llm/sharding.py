"""Sharding by weighted rendezvous hashing.

Each shard is scored by hashing the record's key with the shard index, and the record goes to the
highest-scoring shard. Adding a shard leaves existing scores unchanged, so records move only to the
new shard, in proportion to its weight. Setting a weight to zero retires that shard and moves only
its records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from txnscore.functions.values import named
from txnscore.llm.tables import pack_input_columns, unpack_input_columns
from txnscore.plans.ranking import exclusive_running_sum

# Maximum number of cells (hash ranges) across all shards. Bounds the broadcast slot offset table.
_MAX_CELLS = 2**18


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Return the index of the highest-scoring shard for a key. Null is hashed like any other key."""
    if (
        not weights
        or not all(0 <= weight < math.inf for weight in weights)
        or not any(weights)
    ):
        raise ValueError("Shard weights must be finite, not negative, and not all zero")

    def score_shard(weight: Column, shard: Column) -> Column:
        # Hash the key as a string so that widening its type does not reassign records.
        hash_bits = shiftrightunsigned(xxhash64(key.cast("string"), shard), 12)
        return weight / -log((hash_bits + 0.5) / 2**52)

    scores = transform(
        lit([float(weight) for weight in weights]),
        lambda weight, shard: struct(score_shard(weight, shard), shard.alias("shard")),
    )
    return array_max(scores)["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key_col: str = "doc_id",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous zero-based position in the shard.

    The key determines the shard and need not be unique. Slots are ordered by a hash of the id, so
    each shard is deterministically shuffled for training. To avoid numbering a whole shard or key
    in one task, shards are split into hash ranges, and cumulative row counts give each range its
    starting slot. This reads the key and id columns twice, so ``df`` must be deterministic.

    All rows are preserved, and no other column is inspected. Null keys and ids are treated as
    ordinary values, and rows with the same key and id get adjacent slots. Empty input produces
    empty output.
    """
    if len(weights) > _MAX_CELLS // 2:
        raise ValueError(f"At most {_MAX_CELLS // 2} shards are supported")
    record_id = named(id_col).cast("string")
    shard = shard_of(named(key_col), weights)
    id_hash = xxhash64(record_id)
    cell = shiftright(id_hash, 64 - _cell_bits(df, len(weights)))
    assigned_df = pack_input_columns(
        df, name=record_id, shard=shard, cell=cell, order=id_hash
    )

    first_slot = exclusive_running_sum(
        "count", Window.partitionBy("shard").orderBy("cell")
    ).alias("first")
    offsets_df = (
        assigned_df.groupBy("shard", "cell").count().select("shard", "cell", first_slot)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("order", "name")
    )
    return unpack_input_columns(
        assigned_df.join(broadcast(offsets_df), ["shard", "cell"], "left"),
        shard=col("shard"),
        slot=col("first") + row_number - 1,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by ``shard``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _cell_bits(df: DataFrame, num_shards: int) -> int:
    """Return the number of hash bits for about 32 cells per shuffle partition. Slots are unaffected."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, int(math.log2(min(_MAX_CELLS, 32 * num_partitions) / num_shards)))
