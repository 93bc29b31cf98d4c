"""Monitor the served model for drift between scoring requests and the customer baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnscore.models.registry import ModelChoice, load_model
from txnscore.operators.drift import compute_drift_buckets, summarize_drift
from txnscore.operators.features import customer_features
from txnscore.operators.scoring import score_customers, get_scored_features
from txnscore.plans.scratch import materialize, scratch_scope
from txnscore.schema import feature_names
from txnscore.sources.outputs import OutputFolder


@scratch_scope()
def write_drift_report(
    transactions: DataFrame,
    requests: DataFrame,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
) -> OutputFolder:
    """Compare the features and credit scores of valid requests with the customer baseline.

    Overwrites ``output`` with ``summary`` (each measure's population stability index) and the
    underlying ``buckets``. Uses ``model`` if given, otherwise the latest model in the registry.
    """
    spark = transactions.sparkSession
    loaded_model = load_model(spark, registry, model)
    customers = customer_features(transactions)
    features = feature_names(customers)
    measures = [*features, "credit_score"]
    baseline = materialize(
        score_customers(customers, loaded_model, keep=features).select(measures)
    )
    buckets = materialize(
        compute_drift_buckets(baseline, get_scored_features(requests, loaded_model))
    )
    folder = OutputFolder(spark, output)
    folder.replace({"summary": summarize_drift(buckets, measures), "buckets": buckets})
    return folder
