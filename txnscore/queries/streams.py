"""Queries that read a table as a stream, run a job to completion and return its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnscore.models.families import BOOSTING, FOREST, Family
from txnscore.models.trained import TrainingSet
from txnscore.operators.scoring import PREDICTION_COLUMNS
from txnscore.plans.concurrency import run_concurrently
from txnscore.plans.scratch import new_scratch_path
from txnscore.queries.inputs import materialize_training_customers
from txnscore.queries.training import UNTUNED_SETTINGS
from txnscore.schema import FEATURES
from txnscore.sources.outputs import OutputFolder
from txnscore.sources.tables import table_path
from txnscore.streaming.requests import (
    read_hourly_report,
    keep_current_scores,
    keep_hourly_report,
    serve_requests,
)
from txnscore.streaming.runner import current_rows, request_stream, transaction_stream
from txnscore.streaming.transactions import (
    keep_customer_aggregates,
    keep_customer_scores,
    keep_daily_profile,
)


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the responses."""
    output_path = new_scratch_path(spark)
    serve_requests(
        _read_request_stream(spark, data_dir), output_path, registry=data_dir
    ).awaitTermination()
    return OutputFolder(spark, output_path).read("responses")


def serve_saved_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save random forest and boosted tree models, then reload them to score the stream."""
    training_set = TrainingSet(
        materialize_training_customers(spark, data_dir), FEATURES
    )

    def fit_and_score(family: Family) -> DataFrame:
        model_path = new_scratch_path(spark)
        output_path = new_scratch_path(spark)
        family.fit(training_set, UNTUNED_SETTINGS[family]).save(model_path)
        serve_requests(
            _read_request_stream(spark, data_dir), output_path, model=model_path
        ).awaitTermination()
        responses_df = OutputFolder(spark, output_path).read("responses")
        return responses_df.select(
            "request_id", lit(family.name).alias("model_family"), *PREDICTION_COLUMNS
        )

    tasks = [partial(fit_and_score, FOREST), partial(fit_and_score, BOOSTING)]
    forest_df, boosting_df = run_concurrently(spark, tasks, training_set.fits_at_once)
    return forest_df.union(boosting_df).distinct()


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score for each customer's latest valid request."""
    output_path = new_scratch_path(spark)
    keep_current_scores(
        _read_request_stream(spark, data_dir), output_path, registry=data_dir
    ).awaitTermination()
    return current_rows(spark, output_path, "customer_id")


def stream_hourly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, rejects by reason, high-risk flags and mean credit score per hour."""
    output_path = new_scratch_path(spark)
    keep_hourly_report(
        _read_request_stream(spark, data_dir), output_path, registry=data_dir
    ).awaitTermination()
    return read_hourly_report(spark, output_path)


def stream_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spending aggregates and last activity from the transaction stream."""
    output_path = new_scratch_path(spark)
    keep_customer_aggregates(
        _read_transaction_stream(spark, data_dir), output_path
    ).awaitTermination()
    return current_rows(spark, output_path, "customer_id")


def stream_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's latest credit score from the transaction stream."""
    output_path = new_scratch_path(spark)
    stream_df = _read_transaction_stream(spark, data_dir)
    keep_customer_scores(stream_df, output_path, registry=data_dir).awaitTermination()
    return OutputFolder(spark, output_path).read("scores").drop("model_version")


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily row, null and fraud counts and amount statistics for the transaction stream."""
    output_path = new_scratch_path(spark)
    keep_daily_profile(
        _read_transaction_stream(spark, data_dir), output_path
    ).awaitTermination()
    return current_rows(spark, output_path, "txn_day")


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_stream(spark, table_path(data_dir, "scoring_requests"))


def _read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_stream(spark, table_path(data_dir, "raw_transactions"))
