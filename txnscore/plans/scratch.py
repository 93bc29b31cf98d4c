"""Intermediate tables written to shared storage so that they survive executor loss.

They are deleted when the enclosing ``scratch_scope`` ends, or at application exit if there is none.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txnscore.sources.files import NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_Folders = dict[tuple[str, str], NewFolder]

_lock = threading.Lock()
_application_folders: _Folders = {}
_scope_folders: ContextVar[_Folders] = ContextVar("scope_folders")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated function when it exits.

    DataFrames and models that read these tables must not be used afterwards.
    """
    folders: _Folders = {}
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders.values():
            folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the current scope's scratch directory."""
    folders = _scope_folders.get(_application_folders)
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in folders:
            folders[key] = NewFolder(spark, f"{checkpoint_dir}/txnscore-{uuid4().hex}")
            if folders is _application_folders:
                folders[key].remove_at_exit()
        return f"{folders[key]}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Use this before reusing an expensive result. Unlike a row-based checkpoint, Parquet allows
    column pruning in later passes and gives the planner an accurate size for join planning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnscore-"))
    return sc.getCheckpointDir()
