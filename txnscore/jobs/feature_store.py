"""A customer feature store updated incrementally from batches of transactions.

Means, standard deviations and modes can't be updated from their previous values alone, so the
store keeps partial aggregates: running totals and category counts per customer.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from txnscore.functions.times import add_24_hours, start_timestamp
from txnscore.functions.values import as_double, nan_to_null, total
from txnscore.operators import features
from txnscore.plans.scratch import scratch_scope
from txnscore.plans.skew import Summary, summarize_by_key
from txnscore.schema import CATEGORY_COLUMNS, TRANSACTION_FIELDS, require_columns
from txnscore.sources.outputs import MergedTables, OutputFolder, Tag

_CATEGORY_TYPES = {
    name: dtype for _, name, dtype in TRANSACTION_FIELDS if name in CATEGORY_COLUMNS
}
_SUM_COLUMNS = (
    "transaction_count",
    "amount_count",
    "total_amount",
    "value_count",
    "total_value",
)


class FeatureStore:
    """Incrementally maintained features for all customers, equivalent to a full recomputation."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = MergedTables(
            spark, path, {"totals": _merge_totals, "tally": _merge_category_counts}
        )
        self.set_aside = OutputFolder(spark, f"{path}/set_aside")

    @scratch_scope()
    def merge(
        self,
        batch_df: DataFrame,
        batch_id: Tag,
        quarantine_tables: Mapping[str, DataFrame] | None = None,
    ) -> bool:
        """Merge a batch atomically and return True, or return False if it was already merged.

        Any ``quarantine_tables`` from reading the batch are first appended to the ``set_aside``
        folder.
        """
        if self._tables.folder.has(batch_id):
            return False
        require_columns(batch_df)
        if quarantine_tables and not self.set_aside.has(batch_id):
            self.set_aside.append_compacting(quarantine_tables, batch_id)
        self._tables.add(
            {
                "totals": _aggregate_totals(batch_df),
                "tally": _count_categories(batch_df),
            },
            batch_id,
        )
        return True

    def read(self) -> DataFrame:
        """Return one row of features per customer, with recency as of the latest snapshot time."""
        amount_count = col("amount_count")
        stddev = sqrt(try_divide("amount_squares", amount_count - 1))
        has_variance = col("min_amount") < col("max_amount")
        activity = features.filter_known_customers(
            self._tables.read("totals")
        ).withColumns(
            {
                "avg_amount": try_divide("total_amount", amount_count),
                "std_amount": when(has_variance, stddev).otherwise(0.0),
                "avg_value": try_divide("total_value", "value_count"),
            }
        )
        snapshot = self._tables.folder.read("totals").agg(
            add_24_hours(F.max("last_transaction"))
        )
        modes = features.compute_modes_from_counts(
            self._tables.read("tally"), _CATEGORY_TYPES
        )
        measures = features.with_rfm(activity, snapshot.scalar())
        return measures.select("customer_id", *features.MEASURES).join(
            modes, "customer_id", "left"
        )


def _aggregate_totals(batch_df: DataFrame) -> DataFrame:
    """Compute mergeable totals per customer.

    Rows without a customer ID are included because they count toward the snapshot time.
    """
    amount = as_double("amount")
    value = nan_to_null(batch_df, "txn_value")
    return batch_df.groupBy("customer_id").agg(
        count_if(features.is_counted(batch_df)).alias("transaction_count"),
        F.count(amount).alias("amount_count"),
        total(amount).alias("total_amount"),
        F.count(value).alias("value_count"),
        total(value).alias("total_value"),
        (var_pop(amount) * F.count(amount)).alias("amount_squares"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.max(start_timestamp(batch_df)).alias("last_transaction"),
    )


def _merge_totals(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates, of which each customer has only a few.

    Sums of squares are centered on the mean to avoid losing precision.
    """
    window = Window.partitionBy("customer_id")
    amount, count = (
        F.sum(name).over(window) for name in ("total_amount", "amount_count")
    )
    mean_delta = try_divide("total_amount", "amount_count") - try_divide(amount, count)
    sum_of_squares = col("amount_squares") + col("amount_count") * mean_delta**2
    return (
        parts.withColumn("amount_squares", sum_of_squares)
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "amount_squares")),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            F.max("last_transaction").alias("last_transaction"),
        )
    )


def _count_categories(batch_df: DataFrame) -> DataFrame:
    missing_cols = {
        name: lit(None) for name in _CATEGORY_TYPES if name not in batch_df.columns
    }
    df = features.filter_known_customers(batch_df).withColumns(missing_cols)
    count_values = partial(features.tally_values, columns=_CATEGORY_TYPES)
    return _count_by_customer(df.select("customer_id", *_CATEGORY_TYPES), count_values)


def _merge_category_counts(parts: DataFrame) -> DataFrame:
    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "column_no", "value").agg(
            F.sum("count").alias("count")
        )

    return _count_by_customer(parts, sum_counts)


def _count_by_customer(df: DataFrame, count_fn: Summary) -> DataFrame:
    """Apply ``count_fn`` after one shuffle by customer; later steps can reuse the partitioning."""
    return summarize_by_key(
        df,
        "customer_id",
        # Sorting makes each customer's rows contiguous, so their counters stay in the CPU cache.
        ordinary=lambda subset: count_fn(
            subset.sortWithinPartitions(xxhash64("customer_id"))
        ),
        hot=count_fn,
    )
