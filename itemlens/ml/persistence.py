"""Save and load models, raising a clear error for missing or partially written ones."""

from __future__ import annotations

from typing import Self

from pyspark.errors import AnalysisException
from pyspark.ml import Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from itemlens.errors import MissingInputError
from itemlens.sources import filesystem
from itemlens.sources.formats import PARQUET
from itemlens.sources.tables import Table
from itemlens.staging import stage


class TableModel(Model, MLReadable, MLWritable):
    """A model whose fitted state is a single table, checkpointed so it no longer depends on the training data."""

    def __init__(self, table: DataFrame):
        super().__init__()
        self.table = stage(table)

    def write(self) -> MLWriter:
        return _TableWriter(self).session(self.table.spark)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _TableReader(cls)


def save_model(spark: SparkSession, model: MLWritable, folder: str) -> None:
    """Save a model or ``PipelineModel`` as a new version in ``folder``, visible only once the write completes."""
    Table(spark, folder, file_format=_ModelFormat()).replace(model)


def load_model(spark: SparkSession, folder: str) -> Transformer:
    """Load the latest model committed by ``save_model``. As usual in Spark ML, it is bound to the active session."""
    return Table(spark, folder, file_format=_ModelFormat()).read()


class _ModelFormat:
    def write(self, model: MLWritable, path: str) -> None:
        writer = model.write()
        writer.save(path)
        filesystem.mark_complete(writer.sparkSession, path)

    def read(self, spark: SparkSession, paths: list[str], _: None) -> Transformer:
        try:
            return DefaultParamsReader.loadParamsInstance(paths[0], spark)
        except AnalysisException as error:
            raise MissingInputError(
                f"The model in {paths[0]} is incomplete: {error.getMessage()}"
            ) from error


class _TableWriter(MLWriter):
    def __init__(self, model: TableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        PARQUET.write(self.model.table.frame, f"{path}/data")
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)


class _TableReader(MLReader):
    def __init__(self, kind: type[TableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TableModel:
        spark = self.sparkSession
        for subpath in ("data/_SUCCESS", "metadata"):
            if not filesystem.exists(spark, f"{path}/{subpath}"):
                raise MissingInputError(
                    f"The model in {path} is missing or incomplete: it has no {subpath}."
                )
        metadata = DefaultParamsReader.loadMetadata(
            path, spark, f"{self.kind.__module__}.{self.kind.__name__}"
        )
        model = self.kind(PARQUET.read(spark, f"{path}/data", None))._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
