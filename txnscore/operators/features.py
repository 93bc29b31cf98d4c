"""Aggregate transactions into one row of features per customer.

Duplicate rows are counted, null and NaN are ignored per column, and string comparison is exact.
Rows with a null customer ID produce no features, but their timestamps still affect the snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    max_by,
    mode,
    posexplode,
    stddev_samp,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from txnscore.functions.times import (
    add_24_hours,
    elapsed_days,
    instant_literal,
    start_timestamp,
)
from txnscore.functions.values import as_double, most_frequent, nan_to_null
from txnscore.plans.scratch import materialize
from txnscore.plans.skew import aggregate_keys_sequentially, summarize_by_key
from txnscore.schema import CATEGORY_COLUMNS, SPENDING_FEATURES, require_columns

MEASURES = (*SPENDING_FEATURES, "frequency", "monetary", "recency")


def is_counted(transactions: DataFrame) -> Column:
    """Return whether a row counts as a transaction: it has an ID, or an amount if IDs aren't stored.

    For CSV exports, ``count_source`` specifies which of the two applies to the source file.
    """
    has_amount = isnotnull(as_double("amount"))
    if "transaction_id" not in transactions.columns:
        return has_amount
    has_id = isnotnull("transaction_id")
    if "count_source" not in transactions.columns:
        return has_id
    return when(col("count_source") == "Amount", has_amount).otherwise(has_id)


def filter_known_customers(transactions: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``customer_id``."""
    return transactions.filter(isnotnull("customer_id"))


def aggregate_customer_spending(transactions: DataFrame) -> DataFrame:
    """Compute spending totals, means, standard deviation and transaction count per customer."""
    require_columns(transactions, ("customer_id", "amount", "txn_value"))
    null_time_df = transactions.withColumn(
        "transaction_start_time", lit(None).cast("timestamp")
    )
    return aggregate_customer_activity(null_time_df).drop("last_transaction")


def aggregate_customer_activity(transactions: DataFrame) -> DataFrame:
    """Compute spending features and ``last_transaction`` per customer. Supports streaming input."""
    return _aggregate_activity(filter_known_customers(require_columns(transactions)))


def compute_snapshot(transactions: DataFrame) -> DataFrame:
    """Return one row with ``snapshot_at``, 24 hours after the latest parseable timestamp."""
    require_columns(transactions, ("transaction_start_time",))
    return transactions.agg(
        add_24_hours(F.max(start_timestamp(transactions))).alias("snapshot_at")
    )


def with_rfm(activity: DataFrame, snapshot: Column) -> DataFrame:
    """Add ``snapshot_at`` and the RFM columns to the output of ``aggregate_customer_activity``."""
    return activity.withColumn("snapshot_at", snapshot).withColumns(
        {
            "frequency": col("transaction_count"),
            "monetary": col("total_value"),
            "recency": elapsed_days(col("last_transaction"), col("snapshot_at")),
        }
    )


def compute_customer_measures(
    transactions: DataFrame,
    snapshot: datetime | str | None = None,
    spending: Sequence[str] = (),
) -> DataFrame:
    """Compute recency, frequency, monetary value and the given ``spending`` features in one scan.

    Recency is relative to ``snapshot``, which is derived from the data by default. Transactions
    after an explicit snapshot are still included, so recency can be negative.
    """
    selected_columns = dict.fromkeys(
        ("transaction_count", "total_value", "last_transaction", *spending)
    )
    activity = _aggregate_activity(require_columns(transactions))
    return _compute_rfm_at_snapshot(
        activity.select("customer_id", *selected_columns), snapshot
    )


def customer_rfm(
    transactions: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer."""
    return compute_customer_measures(transactions, snapshot).select(
        "customer_id",
        "snapshot_at",
        "last_transaction",
        "frequency",
        "monetary",
        "recency",
    )


def get_category_types(transactions: DataFrame) -> dict[str, str]:
    """Map each categorical column present in the input to its data type."""
    dtypes = dict(transactions.dtypes)
    return {name: dtypes[name] for name in CATEGORY_COLUMNS if name in dtypes}


def tally_values(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Count rows per customer, ``column_no`` (index in ``columns``) and value cast to string.

    Spark's ``mode`` would hold all of a customer's values in one buffer; grouped counts can spill,
    be distributed across tasks and be merged with other counts.
    """
    values = array(*(nan_to_null(rows, name).cast("string") for name in columns))
    exploded = rows.select(
        "customer_id", posexplode(values).alias("column_no", "value")
    )
    return exploded.groupBy("customer_id", "column_no", "value").count()


def compute_modes_from_counts(
    counts: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``most_common_<column>`` per customer, breaking ties by the smallest typed value."""
    modes = (
        most_frequent(
            F.expr(f"CAST(if(column_no = {index}, value, NULL) AS {data_type})"),
            col("count"),
        ).alias(f"most_common_{name}")
        for index, (name, data_type) in enumerate(columns.items())
    )
    # String aggregation buffers force a sort-based aggregate, and a hash sorts faster than an ID.
    grouped = counts.groupBy(xxhash64("customer_id").alias("_hash"), "customer_id")
    return grouped.agg(*modes).drop("_hash")


def customer_modes(transactions: DataFrame) -> DataFrame:
    """Compute the per-customer mode of each categorical column present in the input."""
    require_columns(transactions, ("customer_id",))
    columns = get_category_types(transactions)
    rows = filter_known_customers(transactions).select("customer_id", *columns)
    if not columns:
        return rows.distinct()
    return summarize_by_key(
        rows,
        "customer_id",
        ordinary=lambda df: aggregate_keys_sequentially(
            df, "customer_id", _mode_aggregates(df)
        ),
        hot=lambda df: compute_modes_from_counts(tally_values(df, columns), columns),
    )


def summarize_customers(transactions: DataFrame) -> DataFrame:
    """Aggregate spending, last activity and modes per ``customer_id``, including the null key.

    Each row is read, parsed and shuffled once. Rows with hot keys are aggregated map-side in a
    separate scan.
    """
    categories = list(get_category_types(transactions))
    return _with_spending_features(
        summarize_by_key(
            _select_aggregation_inputs(require_columns(transactions), categories),
            "customer_id",
            ordinary=lambda df: aggregate_keys_sequentially(
                df, "customer_id", _base_aggregates() | _mode_aggregates(df)
            ),
            hot=lambda df: _summarize_hot_customers(df, categories),
        )
    )


def customer_features(
    transactions: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Build the model features per customer: spending, RFM and categorical modes.

    With the default snapshot, the result is materialized and cheap to reuse.
    """
    mode_columns = (f"most_common_{name}" for name in get_category_types(transactions))
    customers = _compute_rfm_at_snapshot(summarize_customers(transactions), snapshot)
    return customers.select("customer_id", *MEASURES, *mode_columns)


def _select_aggregation_inputs(
    transactions: DataFrame, categories: Sequence[str] = ()
) -> DataFrame:
    """Select and normalize the columns needed for aggregation."""
    return transactions.select(
        "customer_id",
        as_double("amount").alias("amount"),
        nan_to_null(transactions, "txn_value").alias("txn_value"),
        is_counted(transactions).alias("is_counted"),
        start_timestamp(transactions).alias("started"),
        *(nan_to_null(transactions, name).alias(name) for name in categories),
    )


def _base_aggregates() -> dict[str, Column]:
    """Return aggregates over ``_select_aggregation_inputs``, usable in a window or ``groupBy``."""
    return {
        "total_amount": F.sum("amount"),
        "avg_amount": avg("amount"),
        "transaction_count": count_if("is_counted"),
        "std_amount": stddev_samp("amount"),
        "total_value": F.sum("txn_value"),
        "avg_value": avg(as_double("txn_value")),
        "last_transaction": F.max("started"),
        "min_amount": F.min("amount"),
        "max_amount": F.max("amount"),
    }


def _with_spending_features(aggregated: DataFrame) -> DataFrame:
    """Fill null sums with 0, and set the standard deviation to 0 unless the amounts vary."""
    has_variance = col("min_amount") < col("max_amount")
    features = {
        name: coalesce(name, lit(0)) for name in ("total_amount", "total_value")
    }
    features["std_amount"] = when(has_variance, col("std_amount")).otherwise(0.0)
    return aggregated.withColumns(features).drop("min_amount", "max_amount")


def _aggregate_activity(transactions: DataFrame) -> DataFrame:
    aggregates = (expr.alias(name) for name, expr in _base_aggregates().items())
    return _with_spending_features(
        _select_aggregation_inputs(transactions).groupBy("customer_id").agg(*aggregates)
    )


def _mode_aggregates(rows: DataFrame) -> dict[str, Column]:
    return {
        f"most_common_{name}": mode(nan_to_null(rows, name), deterministic=True)
        for name in get_category_types(rows)
    }


def _summarize_hot_customers(
    transactions: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Compute base aggregates and modes with grouping sets: customer, and customer per category."""
    grouping_sets = [["customer_id"], *(["customer_id", name] for name in categories)]
    grouped = transactions.groupingSets(grouping_sets, "customer_id", *categories).agg(
        (grouping_id() == 2 ** len(categories) - 1).alias("is_whole"),
        count("*").alias("rows"),
        *(expr.alias(name) for name, expr in _base_aggregates().items()),
    )
    return grouped.groupBy("customer_id").agg(
        *(max_by(name, "is_whole").alias(name) for name in _base_aggregates()),
        *(
            most_frequent(col(n), col("rows")).alias(f"most_common_{n}")
            for n in categories
        ),
    )


def _compute_rfm_at_snapshot(
    activity: DataFrame, snapshot: datetime | str | None
) -> DataFrame:
    """Add RFM for known customers, deriving the default snapshot from materialized activity."""
    if snapshot is not None:
        return with_rfm(filter_known_customers(activity), instant_literal(snapshot))
    materialized = materialize(activity)
    (latest_micros,) = materialized.agg(unix_micros(F.max("last_transaction"))).first()
    default_snapshot = add_24_hours(timestamp_micros(lit(latest_micros).cast("bigint")))
    return with_rfm(filter_known_customers(materialized), default_snapshot)
