"""Join stored risk labels to customers, transactions and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnscore.plans.skew import join_lookup
from txnscore.schema import TARGET, require_columns


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the customers labelled 0 or 1. Assumes at most one row per customer."""
    require_columns(labels, ("customer_id", TARGET))
    return labels.filter(col(TARGET).isin(0, 1)).select("customer_id", TARGET)


def join_customer_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the training set by joining customers to valid labels, added as the last column."""
    return customers.join(filter_valid_labels(labels), "customer_id")


def join_transaction_labels(
    transactions: DataFrame,
    labels: DataFrame,
    keep_unlabelled: bool = False,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Add the customer's label to each transaction using a skew-aware join.

    If the join needs a shuffle, the string columns in ``categories`` are dictionary-encoded for it.
    """
    how = "left" if keep_unlabelled else "inner"
    return join_lookup(
        transactions, filter_valid_labels(labels), "customer_id", how, categories
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row per run and customer. Assumes rows sharing that key are exact duplicates."""
    require_columns(predictions, ("run_id", "customer_id", "probability"))
    grouped = predictions.groupBy("run_id", "customer_id")
    return grouped.agg(F.max("probability").alias("probability"))


def join_prediction_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct predictions that have both a probability and a valid label.

    Deduplication runs first, so the join sees at most one row per run and customer.
    """
    valid_predictions = deduplicate_predictions(predictions).dropna(
        subset=["probability"]
    )
    return valid_predictions.join(filter_valid_labels(labels), "customer_id")
