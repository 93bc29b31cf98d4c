"""Queries that evaluate previous training runs on their holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.jobs import experiments
from txnscore.models.registry import version_records
from txnscore.operators import metrics
from txnscore.plans.scratch import new_scratch_path
from txnscore.queries.inputs import load_holdout_predictions
from txnscore.sources.tables import load_table

_RUN_KEYS = ("run_id",)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for each run."""
    return metrics.classification_metrics(
        load_holdout_predictions(spark, data_dir), _RUN_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    run_metrics = metrics.evaluate(load_holdout_predictions(spark, data_dir), _RUN_KEYS)
    return run_metrics.select("run_id", "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC from sketches, for holdout sets too large to rank."""
    return metrics.approx_roc_auc(load_holdout_predictions(spark, data_dir), _RUN_KEYS)


def score_cutoff_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged customer counts and classification metrics per run and credit score cutoff."""
    return metrics.cutoff_metrics(load_holdout_predictions(spark, data_dir), _RUN_KEYS)


def run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every run and its metrics in the experiment table, flagging each job's best run."""
    table_path = new_scratch_path(spark)
    runs = _load_and_evaluate_runs(spark, data_dir)
    experiments.record_runs(runs, table_path)
    return experiments.read_runs(spark, table_path).select(
        *runs.drop("started_at").columns
    )


def best_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON summary of each training job's best run."""
    return experiments.publish_summaries(
        _load_and_evaluate_runs(spark, data_dir), new_scratch_path(spark)
    )


def model_version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each job's best run as a model version with its run ID, parameters and metrics."""
    registry_path = new_scratch_path(spark)
    experiments.register_winners(
        _load_and_evaluate_runs(spark, data_dir), registry_path
    )
    return version_records(spark, registry_path)


def _load_and_evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = load_table(spark, data_dir, "training_runs")
    return experiments.evaluate_runs(runs, load_holdout_predictions(spark, data_dir))
