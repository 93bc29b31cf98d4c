"""Missing-value handling and duplicate detection for raw transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct

from txnscore.functions.values import nan_to_null
from txnscore.plans.scratch import materialize
from txnscore.plans.skew import join_lookup
from txnscore.schema import TEXT_CATEGORY_COLUMNS, require_columns

MISSING_TEXT = "Missing"


def clean_transactions(
    transactions: DataFrame, required_cols: Sequence[str] = ("customer_id", "amount")
) -> DataFrame:
    """Drop rows missing a required value; fill null ``txn_value`` with 0 and categories with "Missing"."""
    require_columns(transactions, required_cols)
    defaults = {"txn_value": 0, **dict.fromkeys(TEXT_CATEGORY_COLUMNS, MISSING_TEXT)}
    valid_rows = transactions.dropna(subset=list(required_cols))
    return valid_rows.fillna(
        {name: value for name, value in defaults.items() if name in valid_rows.columns}
    )


def find_duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs, flagging those whose rows differ in more than ``batch_id``.

    A first pass reads only the IDs to find the few duplicates, so only their records are compared.
    """
    require_columns(transactions, ("transaction_id", "batch_id"))
    rows_with_id = transactions.filter(isnotnull("transaction_id"))
    counts = rows_with_id.groupBy("transaction_id").agg(count("*").alias("row_count"))
    duplicate_ids = materialize(counts.filter(col("row_count") > 1))
    payload_cols = [
        name
        for name in transactions.columns
        if name not in ("transaction_id", "batch_id")
    ]
    record = struct(
        *(nan_to_null(transactions, name).alias(name) for name in payload_cols)
    )
    return (
        join_lookup(rows_with_id, duplicate_ids, "transaction_id")
        .groupBy("transaction_id", "row_count")
        .agg(
            count_distinct("batch_id").alias("batch_count"),
            count_distinct(record).alias("version_count"),
        )
        .withColumn("conflicting", col("version_count") > 1)
    )
