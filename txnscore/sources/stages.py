"""Save and load fitted Spark ML stages whose state includes a DataFrame."""

from __future__ import annotations

from abc import ABC
from typing import Any

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame


class TableModel(Model, MLReadable, MLWritable, ABC):
    """A model backed by a ``table`` of any size and a few JSON-serializable keyword arguments.

    It is saved like any other stage, standalone or in a ``PipelineModel``. Loading calls the
    subclass constructor with the same table and keyword arguments.
    """

    def __init__(self, table: DataFrame, **fitted: Any):
        super().__init__()
        self.table, self.fitted = table, fitted

    def write(self) -> MLWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableModelReader(cls)


class _TableModelWriter(MLWriter):
    def __init__(self, model: TableModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model = self._model
        DefaultParamsWriter.saveMetadata(
            model, path, self.sparkSession, {"fitted": model.fitted}
        )
        model.table.write.parquet(f"{path}/table")


class _TableModelReader(MLReader):
    def __init__(self, model_class: type[TableModel]):
        super().__init__()
        self._model_class = model_class

    def load(self, path: str) -> TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(f"{path}/table")
        return self._model_class(table, **metadata["fitted"])._resetUid(metadata["uid"])
