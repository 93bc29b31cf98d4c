"""Weight of Evidence (WoE) and Information Value queries for risk features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import woe
from txnscore.operators.features import customer_modes
from txnscore.operators.labels import join_customer_labels, join_transaction_labels
from txnscore.operators.segments import with_proxy_label
from txnscore.plans.scratch import materialize
from txnscore.queries.inputs import (
    labels,
    materialize_rfm,
    materialize_training_customers,
    transactions,
)
from txnscore.schema import (
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_CATEGORY_COLUMNS,
    TEXT_FEATURES,
)


def woe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE table for numeric customer features against the stored label."""
    return _rename_count_to_customers(
        woe.compute_numeric_woe(
            materialize_training_customers(spark, data_dir), NUMERIC_FEATURES
        )
    )


def woe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE table for categorical customer features against the stored label."""
    modes = customer_modes(transactions(spark, data_dir).drop("country_code"))
    customers = join_customer_labels(modes, labels(spark, data_dir))
    return _rename_count_to_customers(woe.categorical_woe(customers, TEXT_FEATURES))


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customer features by Information Value for scorecard feature selection."""
    return woe.WoeEncoder(
        materialize_training_customers(spark, data_dir), FEATURES
    ).information_values()


def woe_encode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled customers with each feature replaced by the WoE of its bucket."""
    customers = materialize_training_customers(spark, data_dir)
    return woe.WoeEncoder(customers, FEATURES).encode(customers).drop(*FEATURES)


def woe_transaction_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction-level WoE for categorical columns against the customer's label."""
    transactions_df = transactions(spark, data_dir).select(
        "customer_id", *TEXT_CATEGORY_COLUMNS
    )
    labelled = join_transaction_labels(
        transactions_df,
        labels(spark, data_dir),
        keep_unlabelled=True,
        categories=TEXT_CATEGORY_COLUMNS,
    )
    return woe.categorical_woe(labelled, TEXT_CATEGORY_COLUMNS)


def approx_woe_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE for transaction amount and value using approximate quintiles and exact counts."""
    amount_columns = ("amount", "txn_value")
    transactions_df = transactions(spark, data_dir).select(
        "customer_id", *amount_columns
    )
    labelled = join_transaction_labels(transactions_df, labels(spark, data_dir)).drop(
        "customer_id"
    )
    return woe.approx_numeric_woe(materialize(labelled), amount_columns).drop(
        "row_count"
    )


def proxy_label_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE for transaction count, monetary value and recency against a new proxy label."""
    labelled = with_proxy_label(materialize_rfm(spark, data_dir))
    customers = labelled.withColumnRenamed("frequency", "transaction_count")
    return _rename_count_to_customers(
        woe.compute_numeric_woe(customers, ("transaction_count", "monetary", "recency"))
    )


def _rename_count_to_customers(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("row_count", "customers")
