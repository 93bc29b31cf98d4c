"""Score customers and JSON requests. Scoring is row-wise, so batch and streaming behave alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)

from txnscore.functions.scores import MAX_SCORE, MIN_SCORE, credit_score, high_risk_flag
from txnscore.functions.values import total
from txnscore.models.base import RiskModel
from txnscore.plans.shapes import aggregate_to_rows, evaluated_once
from txnscore.schema import TARGET
from txnscore.sources.requests import (
    STANDARD_FEATURE_TYPES,
    with_features,
    with_parsed_fields,
)

PREDICTION_COLUMNS = ("risk_probability", TARGET, "credit_score")
SCORED = "scored"
REJECT_REASONS = ("malformed", "missing_feature", "bad_type")


def with_scores(
    df: DataFrame,
    probability_col: str = "risk_probability",
    min_score: int = MIN_SCORE,
    max_score: int = MAX_SCORE,
) -> DataFrame:
    """Add ``is_high_risk`` and ``credit_score``, derived from a probability column."""
    risk = col(probability_col)
    return df.withColumns(
        {
            TARGET: high_risk_flag(risk),
            "credit_score": credit_score(risk, min_score, max_score),
        }
    )


def score_customers(
    customers: DataFrame, model: RiskModel, keep: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Score customers, returning the ``keep`` columns, model version and ``PREDICTION_COLUMNS``."""
    predictions = model.with_probability(evaluated_once(customers))
    return with_scores(
        predictions.select(*keep, _model_version_column(model), "risk_probability")
    )


def answer_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Score each request, rejecting invalid ones with a reason without failing the others.

    ``status`` is ``scored`` or the first of the ``REJECT_REASONS`` that applies. ``feature`` is the
    alphabetically first feature with that error. ``PREDICTION_COLUMNS`` are null unless scored.
    """
    malformed, missing_feature, bad_type = REJECT_REASONS
    status = (
        when(isnull("fields"), malformed)
        .when(size("absent") > 0, missing_feature)
        .when(size("mistyped") > 0, bad_type)
        .otherwise(SCORED)
    )
    predictions = model.with_probability(
        with_features(with_parsed_fields(requests), model.feature_types)
    )
    results = predictions.select(
        *requests.columns,
        _model_version_column(model),
        status.alias("status"),
        coalesce(get("absent", 0), get("mistyped", 0)).alias("feature"),
        when(status == SCORED, col("risk_probability")).alias("risk_probability"),
    )
    return with_scores(evaluated_once(results))


def score_requests_for_storage(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Run ``answer_requests``, keeping ``body`` only for rejected requests to reduce storage."""
    rejected_body = when(col("status") != SCORED, col("body"))
    return answer_requests(requests, model).withColumn("body", rejected_body)


def scored(results: DataFrame) -> DataFrame:
    """Return the successfully scored requests."""
    return results.filter(col("status") == SCORED)


def rejects(results: DataFrame) -> DataFrame:
    """Return the rejected requests as received, with their ``reason`` and invalid ``feature``."""
    rejected = results.filter(col("status") != SCORED)
    return rejected.drop(*PREDICTION_COLUMNS).withColumnRenamed("status", "reason")


def get_scored_features(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Return the standard and model features and ``credit_score`` per distinct valid request."""
    feature_types = STANDARD_FEATURE_TYPES | model.feature_types
    valid_requests = with_features(
        with_parsed_fields(requests).drop("body"), feature_types
    ).filter(_has_required_features(model))
    results = with_scores(model.with_probability(valid_requests))
    return results.select(
        *requests.drop("body").columns, *feature_types, "credit_score"
    ).distinct()


def compare_models(requests: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Score distinct requests with every model and summarize differences from the last model.

    Request bodies are parsed once for all models, which must agree on each feature's type.
    Deduplication runs after scoring, when rows are only a few numeric columns wide.
    """
    name_type_pairs = {
        entry for model in models for entry in model.feature_types.items()
    }
    feature_types = dict(sorted(name_type_pairs))
    if len(feature_types) < len(name_type_pairs):
        raise ValueError("A feature is a number in one model and a text in another")
    results = with_features(
        with_parsed_fields(requests.select("request_id", "body")).drop("body"),
        feature_types,
    )
    risk_cols = [f"_risk_{index}" for index in range(len(models))]
    for risk_col, model in zip(risk_cols, models):
        predictions = model.with_probability(results)
        predictions = predictions.withColumn(
            risk_col, when(_has_required_features(model), col("risk_probability"))
        )
        results = evaluated_once(predictions.drop("risk_probability"))
    summaries = []
    for risk_col, model in zip(risk_cols, models):
        flag = high_risk_flag(col(risk_col))
        summary = struct(
            lit(model.version),
            lit(model is models[-1]),
            count(risk_col),
            count("*") - count(risk_col),
            total(flag),
            avg(risk_col),
            avg(credit_score(col(risk_col))),
            count_if(flag != high_risk_flag(col(risk_cols[-1]))),
        )
        summaries.append(summary)
    return aggregate_to_rows(
        results.select("request_id", *risk_cols).distinct(),
        summaries,
        "model_version bigint, is_latest boolean, scored bigint, rejected bigint, high_risk bigint,"
        " avg_probability double, avg_credit_score double, flag_changes bigint",
    )


def _has_required_features(model: RiskModel) -> Column:
    required_features = lit(list(model.feature_types)).cast("array<string>")
    return ~arrays_overlap(concat("absent", "mistyped"), required_features)


def _model_version_column(model: RiskModel) -> Column:
    return lit(model.version).cast("bigint").alias("model_version")
