"""Source and derived tables shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.features import customer_features, compute_customer_measures
from txnscore.operators.labels import join_customer_labels, join_prediction_labels
from txnscore.plans.scratch import materialize
from txnscore.sources.tables import load_table, read_requests, table_path


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transactions."""
    return load_table(spark, data_dir, "raw_transactions")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored risk labels."""
    return load_table(spark, data_dir, "risk_labels")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON scoring requests."""
    return read_requests(spark, table_path(data_dir, "scoring_requests"))


def materialize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each customer's recency, frequency and monetary value."""
    measures = compute_customer_measures(transactions(spark, data_dir))
    return measures.select("customer_id", "frequency", "monetary", "recency")


def materialize_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the features and stored label of each labelled customer."""
    features = customer_features(transactions(spark, data_dir))
    return materialize(join_customer_labels(features, labels(spark, data_dir)))


def load_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid holdout predictions from previous training runs, joined to their true labels."""
    predictions = load_table(spark, data_dir, "holdout_predictions")
    return join_prediction_labels(predictions, labels(spark, data_dir))
