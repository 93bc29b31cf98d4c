"""Stratified splits, folds and class weights, with exact sizes and independent of row order.

Within each class, customers are ordered by a seeded hash of their key and split at exact ranks.
Only the few boundary rows are collected; all other rows are assigned by comparison with those
boundaries, so the full table is never shuffled or sorted.

``df`` must be a materialized table with unique keys and a non-null target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    lit,
    shiftright,
    when,
    xxhash64,
)

from txnscore.plans.ranking import exclusive_running_sum
from txnscore.plans.shapes import create_local_table
from txnscore.schema import DEFAULT_SEED, TARGET

TEST_SHARE = Fraction(1, 5)
FOLDS = 3
ROWS_PER_HASH_RANGE = 1_000_000


def class_sizes(df: DataFrame, target: str = TARGET) -> dict[int, int]:
    """Return the row count per class, sorted by label."""
    return dict(sorted(df.groupBy(target).count().collect()))


def can_stratify(sizes: Mapping[int, int]) -> bool:
    """Return whether there are at least two classes and every class has at least two rows."""
    return len(sizes) > 1 and min(sizes.values()) > 1


def balanced_class_weight(sizes: Mapping[int, int], target: str = TARGET) -> Column:
    """Return row weights that give each class equal total weight and sum to the row count."""
    row_count = sum(sizes.values())
    return _value_by_class(
        sizes, target, lambda size: row_count / (len(sizes) * size)
    ).cast("double")


def with_class_weights(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Add the ``class_size``, balanced ``weight`` and ``can_stratify`` columns."""
    sizes = class_sizes(df, target)
    return df.withColumns(
        {
            "class_size": _value_by_class(sizes, target, lambda size: size).cast(
                "bigint"
            ),
            "weight": balanced_class_weight(sizes, target),
            "can_stratify": lit(can_stratify(sizes)),
        }
    )


def with_train_test_split(
    df: DataFrame,
    test_share: Fraction | float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    key: str = "customer_id",
    target: str = TARGET,
) -> DataFrame:
    """Add ``subset``: ``test`` for exactly ``ceil(test_share * n)`` rows, else ``train``.

    If stratification is possible, test rows are allocated proportionally by largest remainder.
    """
    sizes, stratum = class_sizes(df, target), col(target)
    row_count = sum(sizes.values())
    if row_count and not can_stratify(sizes):
        sizes, stratum = {0: row_count}, lit(0)
    test_size = math.ceil(row_count * Fraction(str(test_share)))
    quotas = {label: test_size * size // row_count for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: -(test_size * sizes[label] % row_count)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    split_sizes = {
        label: [quotas[label], size - quotas[label]] for label, size in sizes.items()
    }
    split_index = _split_index(df, stratum, split_sizes, key, seed)
    return df.withColumn("subset", when(split_index == 0, "test").otherwise("train"))


def with_folds(
    df: DataFrame,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
    key: str = "customer_id",
    target: str = TARGET,
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most one, per class and overall."""
    fold_sizes, offset = {}, 0
    for label, size in class_sizes(df, target).items():
        # Allocate round-robin: each class starts at the fold where the previous class stopped.
        fold_sizes[label] = [
            len(range((fold - offset) % folds, size, folds)) for fold in range(folds)
        ]
        offset += size
    return df.withColumn("fold", _split_index(df, col(target), fold_sizes, key, seed))


def _value_by_class(
    sizes: Mapping[int, int], target: str, value_fn: Callable[[int], float]
) -> Column:
    cases = (
        when(col(target) == label, value_fn(size)) for label, size in sizes.items()
    )
    return coalesce(*cases, lit(None))


def _split_index(
    df: DataFrame, stratum: Column, parts: Mapping[int, list[int]], key: str, seed: int
) -> Column:
    """Return each row's zero-based split index by hash order, given per-stratum split sizes."""
    key_hash = xxhash64(lit(seed), key)
    boundary_ranks = create_local_table(
        df.sparkSession,
        (
            (label, rank)
            for label, sizes in parts.items()
            for rank in accumulate(sizes[:-1])
        ),
        "stratum bigint, cut_rank bigint",
    )
    # Bucket rows by the leading hash bits to get ordered ranges of roughly equal size.
    prefix_bits = (
        sum(map(sum, parts.values())) // ROWS_PER_HASH_RANGE
    ).bit_length() + 1
    hashed = df.select(
        stratum.cast("bigint").alias("stratum"),
        shiftright(key_hash, 64 - prefix_bits).alias("hash_range"),
        key_hash.alias("draw"),
        col(key).alias("key"),
    )
    offset = col("cut_rank") - col("first_rank")
    boundary_ranges = (
        hashed.groupBy("stratum", "hash_range")
        .count()
        .withColumn(
            "first_rank",
            exclusive_running_sum(
                "count", Window.partitionBy("stratum").orderBy("hash_range")
            ),
        )
        .join(broadcast(boundary_ranks), "stratum")
        .filter((offset >= 0) & (offset < col("count")))
    )
    rank_window = Window.partitionBy("stratum", "hash_range").orderBy("draw", "key")
    boundary_rows = (
        hashed.join(broadcast(boundary_ranges), ["stratum", "hash_range"])
        .withColumn("place", dense_rank().over(rank_window) - 1)
        .filter(col("place") == offset)
        .collect()
    )
    boundary_conditions = (
        (stratum == row["stratum"])
        & (
            (key_hash > row["draw"])
            | ((key_hash == row["draw"]) & (col(key) >= row["key"]))
        )
        for row in boundary_rows
    )
    return sum((condition.cast("int") for condition in boundary_conditions), lit(0))
