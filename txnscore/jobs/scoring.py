"""Batch-score requests or all customers with a saved model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from txnscore.models.registry import ModelChoice, load_model
from txnscore.operators.features import customer_features
from txnscore.operators.scoring import (
    score_requests_for_storage,
    rejects,
    score_customers,
)
from txnscore.plans.scratch import materialize, scratch_scope
from txnscore.sources.outputs import OutputFolder
from txnscore.sources.tables import read_transactions

BOOK_COLUMNS = ("customer_id", "frequency", "monetary", "recency")


@scratch_scope()
def score_requests(
    requests: DataFrame,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
) -> OutputFolder:
    """Score requests with ``model``, defaulting to the latest model in the registry.

    Fails if neither is available. Overwrites ``output`` with two tables: ``responses`` has one row
    per request with its status, and ``rejects`` has the invalid requests with their body and
    rejection reason.
    """
    spark = requests.sparkSession
    responses = materialize(
        score_requests_for_storage(requests, load_model(spark, registry, model))
    )
    folder = OutputFolder(spark, output)
    folder.replace(
        {"responses": responses.drop("body", "feature"), "rejects": rejects(responses)}
    )
    return folder


@scratch_scope()
def score_book(
    transactions: DataFrame,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
    set_aside: Mapping[str, DataFrame] | None = None,
) -> OutputFolder:
    """Overwrite ``scores`` in ``output`` with one scored row per customer in ``transactions``.

    Uses ``model`` if given, otherwise the latest model in the registry. Fails if the model needs
    a feature that can't be derived from the transactions. The quarantine tables in ``set_aside``
    are committed together with the scores.
    """
    spark = transactions.sparkSession
    loaded_model = load_model(spark, registry, model)
    scores = score_customers(
        customer_features(transactions), loaded_model, keep=BOOK_COLUMNS
    )
    folder = OutputFolder(spark, output)
    folder.replace({"scores": scores, **(set_aside or {})})
    return folder


@scratch_scope()
def score_files(
    spark: SparkSession,
    source: str,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
    time_format: str | None = None,
    file_format: str | None = None,
) -> OutputFolder:
    """Run ``score_book`` on the transactions at ``source``, which may be raw CSV exports.

    CSV exports produce two additional tables: ``refused_files`` lists rejected files and their
    missing columns, and ``rejected_lines`` has the file, text and reason for each rejected line.
    """
    loaded_model = load_model(spark, registry, model)
    records, quarantine_tables = read_transactions(
        spark, source, time_format, file_format, skip_refused=True
    )
    return score_book(records, output, model=loaded_model, set_aside=quarantine_tables)
