"""Request and customer scoring queries. The term tables in ``data_dir`` act as the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.functions.scores import MAX_SCORE, MIN_SCORE
from txnscore.jobs.monitoring import write_drift_report
from txnscore.jobs.scoring import score_book, score_requests
from txnscore.models.families import LOGISTIC
from txnscore.models.registry import load_model, register_model
from txnscore.models.terms import load_term_model, load_term_models
from txnscore.models.trained import TrainingSet
from txnscore.operators.features import customer_features
from txnscore.operators.labels import deduplicate_predictions
from txnscore.operators.scoring import (
    PREDICTION_COLUMNS,
    answer_requests,
    compare_models,
    scored,
    with_scores,
)
from txnscore.plans.scratch import new_scratch_path
from txnscore.queries.inputs import (
    requests,
    materialize_training_customers,
    transactions,
)
from txnscore.schema import FEATURES, RFM
from txnscore.sources.requests import extract_request_features
from txnscore.sources.tables import load_table


def credit_scores(
    spark: SparkSession,
    data_dir: str,
    min_score: int = MIN_SCORE,
    max_score: int = MAX_SCORE,
) -> DataFrame:
    """Convert the stored holdout probabilities to high-risk flags and credit scores."""
    predictions_df = deduplicate_predictions(
        load_table(spark, data_dir, "holdout_predictions")
    )
    return with_scores(predictions_df, "probability", min_score, max_score).drop(
        "probability"
    )


def parse_feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed requests into typed features, counting missing, mistyped and extra keys."""
    return extract_request_features(requests(spark, data_dir))


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the latest model and return one response per input row."""
    output = score_requests(
        requests(spark, data_dir), new_scratch_path(spark), registry=data_dir
    )
    return output.read("responses").select("request_id", "status", *PREDICTION_COLUMNS)


def scoring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that the latest model cannot score, with their rejection reasons."""
    output = score_requests(
        requests(spark, data_dir), new_scratch_path(spark), registry=data_dir
    )
    return output.read("rejects").select("request_id", "reason", "feature")


def score_customer_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's risk probability, flag and credit score with the latest model."""
    output = score_book(
        transactions(spark, data_dir), new_scratch_path(spark), registry=data_dir
    )
    return output.read("scores").drop(*RFM)


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed feature contributions to each customer's risk, ranked in descending order."""
    customers_df = customer_features(transactions(spark, data_dir))
    return load_term_model(spark, data_dir).contributions(customers_df)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and credit score drift in requests, using all customers as the baseline."""
    transactions_df = transactions(spark, data_dir)
    requests_df = requests(spark, data_dir)
    return write_drift_report(
        transactions_df, requests_df, new_scratch_path(spark), registry=data_dir
    ).read("summary")


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered model version with the latest on the same requests."""
    return compare_models(requests(spark, data_dir), load_term_models(spark, data_dir))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and register a logistic model, then score the requests using only the reloaded model."""
    registry_path = new_scratch_path(spark)
    training_set = TrainingSet(
        materialize_training_customers(spark, data_dir), FEATURES
    )
    register_model(spark, registry_path, LOGISTIC.fit(training_set, {"C": 1.0}))
    responses_df = answer_requests(
        requests(spark, data_dir), load_model(spark, registry_path)
    )
    return scored(responses_df).select("request_id", *PREDICTION_COLUMNS).distinct()
