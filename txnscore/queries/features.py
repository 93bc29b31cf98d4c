"""Queries that clean transactions and aggregate them into customer features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import cleaning, features, timeline
from txnscore.operators.labels import join_customer_labels
from txnscore.queries.inputs import labels, transactions
from txnscore.schema import TEXT_CATEGORY_COLUMNS


def clean_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions without a customer ID or amount; fill other missing values with constants."""
    cleaned = cleaning.clean_transactions(transactions(spark, data_dir))
    return cleaned.select(
        "transaction_id", "customer_id", "amount", "txn_value", *TEXT_CATEGORY_COLUMNS
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing redelivered records from conflicting ones."""
    return cleaning.find_duplicate_transaction_ids(transactions(spark, data_dir))


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's start time to UTC and extract the hour, day, month and year."""
    return timeline.with_datetime_features(transactions(spark, data_dir)).select(
        "transaction_id",
        "customer_id",
        "transaction_start_time",
        "start_utc",
        *(f"transaction_{part}" for part in timeline.TIME_PARTS),
    )


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending totals, means, standard deviation and transaction count per customer."""
    return features.aggregate_customer_spending(transactions(spark, data_dir))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference timestamp for recency: one day after the latest transaction."""
    return features.compute_snapshot(transactions(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value using the snapshot derived from the data."""
    return features.customer_rfm(transactions(spark, data_dir))


def rfm_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot: datetime | str = "2024-07-01"
) -> DataFrame:
    """Compute recency, frequency and monetary value, with recency relative to ``snapshot``."""
    rfm = features.customer_rfm(transactions(spark, data_dir), snapshot)
    return rfm.drop("snapshot_at", "last_transaction")


def rfm_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill recency, frequency and monetary value as of each month end."""
    return timeline.compute_monthly_rfm(transactions(spark, data_dir))


def customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most common currency, country, provider, product, channel and pricing."""
    return features.customer_modes(transactions(spark, data_dir))


def customer_time_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active day count and most common hour, day, month and year."""
    return timeline.compute_time_patterns(transactions(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 model features for each customer."""
    return features.customer_features(transactions(spark, data_dir))


def features_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set by joining customer features to the stored target labels."""
    return join_customer_labels(
        customer_features(spark, data_dir), labels(spark, data_dir)
    )
