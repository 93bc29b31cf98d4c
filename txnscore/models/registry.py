"""Model registry: look up models for scoring and register new versions.

A registry is a directory. It holds either coefficient tables for externally trained logistic
models, or numbered versions of models trained and registered by this package. Each version
stores the metadata of the training run that produced it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from txnscore.models.base import ModelUnavailableError, RiskModel
from txnscore.models.trained import TrainedModel
from txnscore.plans.shapes import create_local_table
from txnscore.sources.outputs import OutputVersion, OutputFolder

# A model instance, a saved model's path, or a registry version; None selects the latest version.
ModelChoice = RiskModel | str | os.PathLike | int | None

_RUN_FIELDS = {
    **dict.fromkeys(("job_id", "run_id"), "bigint"),
    **dict.fromkeys(("experiment", "model_family", "params"), "string"),
    "test_rows": "bigint",
}
_RECORD_SCHEMA = ", ".join(
    map(" ".join, {"model_version": "bigint", **_RUN_FIELDS}.items())
)


def register_model(
    spark: SparkSession,
    registry: str,
    model: TrainedModel | None,
    run: Mapping | None = None,
) -> int:
    """Register a new model version, keeping earlier ones, and return its version number.

    ``run`` is the job's best evaluated run. Registration is idempotent per job. If ``model`` is
    None, for example because the run's artifacts no longer exist, only the metadata is stored.
    """
    folder = OutputFolder(spark, registry)
    tag = run and f"job-{run['job_id']}"
    if folder.has(tag):
        records = version_records(spark, registry)
        return records.filter(records["job_id"] == run["job_id"]).first()[
            "model_version"
        ]
    with folder.new_edition(replaces=False, tag=tag) as version:
        record = (version.number, *map((run or {}).get, _RUN_FIELDS))
        create_local_table(spark, [record], _RECORD_SCHEMA).write.parquet(
            f"{version.path}/run"
        )
        if model is not None:
            model.save(f"{version.path}/model")
    return version.number


def version_records(spark: SparkSession, registry: str) -> DataFrame:
    """Return the training run metadata of every version, with an ``is_latest`` flag."""
    versions = OutputFolder(spark, registry).editions
    records = spark.read.schema(_RECORD_SCHEMA).parquet(
        *(f"{v.path}/run" for v in versions)
    )
    return records.withColumn("is_latest", records["model_version"] == len(versions))


def version_record(
    spark: SparkSession, registry: str, version: int | None = None
) -> dict:
    """Return the training run metadata of one version, by default the latest."""
    return (
        spark.read.parquet(f"{_edition(spark, registry, version).path}/run")
        .first()
        .asDict()
    )


def _edition(spark: SparkSession, registry: str, version: int | None) -> OutputVersion:
    matches = [
        v for v in OutputFolder(spark, registry).editions if version in (None, v.number)
    ]
    if not matches:
        requested = "model" if version is None else f"model version {version}"
        raise ModelUnavailableError(f"No {requested} is registered in {registry}")
    return matches[-1]


def _load_saved(
    spark: SparkSession, path: str, version: int | None = None
) -> TrainedModel:
    try:
        return TrainedModel.load(spark, path, version)
    except (Py4JJavaError, PySparkException, KeyError, ValueError) as error:
        raise ModelUnavailableError(f"No model can be loaded from {path}") from error
