"""Streaming jobs for scoring requests. Each job loads its model once at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    spark_partition_id,
    struct,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from txnscore.functions.times import utc_hour_start
from txnscore.functions.values import total
from txnscore.models.registry import ModelChoice, load_model
from txnscore.operators.scoring import (
    PREDICTION_COLUMNS,
    REJECT_REASONS,
    SCORED,
    score_requests_for_storage,
    answer_requests,
    rejects,
    scored,
)
from txnscore.schema import TARGET
from txnscore.sources.outputs import MergedTables, OutputFolder
from txnscore.streaming.runner import start, start_merges, start_upserts


def serve_requests(
    requests: DataFrame,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each request row exactly once to ``responses`` or, with its reason, to ``rejects``."""
    loaded_model = load_model(requests.sparkSession, registry, model)
    folder = OutputFolder(requests.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if folder.has(batch_id):
            return
        results = score_requests_for_storage(batch_df, loaded_model).persist()
        responses = scored(results).select(
            "request_id", "received_at", "model_version", *PREDICTION_COLUMNS
        )
        try:
            tables = {"responses": responses, "rejects": rejects(results)}
            folder.append_compacting(tables, batch_id)
        finally:
            results.unpersist()

    return start(requests, write_batch, output, interval)


def get_latest_scores(results: DataFrame) -> DataFrame:
    """Return each customer's latest scored request, breaking ties by highest ``request_id``."""
    score_struct = struct("received_at", "request_id", *PREDICTION_COLUMNS)
    latest_df = (
        scored(results)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.max(score_struct).alias("latest"))
    )
    columns = ("request_id", "received_at", *PREDICTION_COLUMNS)
    return latest_df.select("customer_id", *(f"latest.{name}" for name in columns))


def keep_current_scores(
    requests: DataFrame,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest score per ``customer_id``. Late requests never overwrite newer scores."""
    latest_df = get_latest_scores(
        _score_with_registered_model(requests, registry, model)
    )
    return start_upserts(latest_df, "customer_id", output, interval)


def keep_hourly_report(
    requests: DataFrame,
    output: str,
    registry: str | None = None,
    model: ModelChoice = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the hourly report, bucketing late rows by event time and deduplicating requests."""
    hour = utc_hour_start(col("received_at")).alias("hour_start")
    # Deduplicate per input partition first, so a hot request ID can't overload one state store.
    deduplicated_df = (
        _score_with_registered_model(requests, registry, model)
        .select("request_id", hour, "status", TARGET, "credit_score")
        .withColumn("task", spark_partition_id())
        .dropDuplicates(["request_id", "task"])
        .dropDuplicates(["request_id"])
    )

    def build_deltas(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"hours": _count_by_hour(batch_df)}

    hourly_table = _hourly_table(requests.sparkSession, output)
    return start_merges(deduplicated_df, hourly_table, build_deltas, output, interval)


def read_hourly_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the request, status and high-risk counts and mean credit score for each UTC hour."""
    hourly_df = _hourly_table(spark, output).read("hours")
    return hourly_df.withColumn(
        "avg_credit_score", try_divide("score_sum", SCORED)
    ).drop("score_sum")


def _count_by_hour(results: DataFrame) -> DataFrame:
    return results.groupBy("hour_start").agg(
        count("*").alias("requests"),
        *(
            count_if(col("status") == name).alias(name)
            for name in (SCORED, *REJECT_REASONS)
        ),
        total(TARGET).alias("high_risk"),
        total("credit_score").alias("score_sum"),
    )


def _hourly_table(spark: SparkSession, output: str) -> MergedTables:
    def sum_partial_aggregates(df: DataFrame) -> DataFrame:
        hour_column, *metric_columns = df.columns
        return df.groupBy(hour_column).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    return MergedTables(spark, output, {"hours": sum_partial_aggregates})


def _score_with_registered_model(
    requests: DataFrame, registry: str | None, model: ModelChoice
) -> DataFrame:
    return answer_requests(requests, load_model(requests.sparkSession, registry, model))
