"""Streaming jobs for transactions: customer aggregates, live scores and a daily profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from txnscore.functions.times import start_timestamp, utc_date
from txnscore.functions.values import as_double
from txnscore.jobs.feature_store import FeatureStore
from txnscore.models.registry import ModelChoice, load_model
from txnscore.operators.features import aggregate_customer_activity
from txnscore.operators.scoring import score_customers
from txnscore.sources.outputs import OutputFolder
from txnscore.streaming.runner import start, start_upserts


def keep_customer_aggregates(
    transactions: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each customer's spending aggregates and last activity, keyed by ``customer_id``."""
    return start_upserts(
        aggregate_customer_activity(transactions), "customer_id", output, interval
    )


def compute_daily_profile(transactions: DataFrame) -> DataFrame:
    """Compute row, missing-value and fraud counts and amount statistics per UTC day.

    Rows with unparseable timestamps are grouped under ``unreadable``.
    """
    day = coalesce(utc_date(col("start_utc")).cast("string"), lit("unreadable"))
    amount = as_double("amount")
    return (
        transactions.withColumn("start_utc", start_timestamp(transactions))
        .groupBy(day.alias("txn_day"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("customer_id")).alias("missing_customer"),
            count_if(isnull(amount)).alias("missing_amount"),
            count_if(col("fraud_result") == 1).alias("fraud_rows"),
            F.min(amount).alias("min_amount"),
            avg(amount).alias("avg_amount"),
            F.max(amount).alias("max_amount"),
        )
    )


def keep_daily_profile(
    transactions: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the daily profile, keyed by ``txn_day``. Late rows count toward their event date."""
    return start_upserts(
        compute_daily_profile(transactions), "txn_day", output, interval
    )


def keep_customer_scores(
    transactions: DataFrame,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch into a feature store and replace the ``scores`` table in ``output``.

    All customers are rescored because a batch advances the snapshot time, which also changes the
    recency of inactive customers. The model is loaded once at startup.
    """
    spark = transactions.sparkSession
    loaded_model = load_model(spark, registry, model)
    store = FeatureStore(spark, f"{output}/features")
    folder = OutputFolder(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(batch_df, batch_id)
        if not folder.has(batch_id):
            scores = score_customers(
                store.read(), loaded_model, keep=("customer_id", "recency")
            )
            folder.replace({"scores": scores}, batch_id)

    return start(transactions, write_batch, output, interval)
