"""Saving and loading models that consist of scalar constants and DataFrames."""

import json
from typing import Any

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from halfstar.sources.tables import literal_table, write_tables


def model_path(output_dir: str) -> str:
    """Return the model path within a job's output directory."""
    return f"{output_dir}/model"


class TableModel(Model, MLWritable, MLReadable):
    """A model that is saved as Spark ML metadata plus one Parquet directory per table."""

    def __init__(self, tables: dict[str, DataFrame], **constants: Any) -> None:
        super().__init__()
        self.tables = tables
        self.constants = constants

    def save_in(self, output_dir: str) -> None:
        """Save to :func:`model_path`, overwriting any existing model."""
        self.write().overwrite().save(model_path(output_dir))

    def write(self) -> MLWriter:
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableModelReader(cls)


class _TableModelWriter(MLWriter):
    def __init__(self, model: TableModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model, spark = self.model, self.sparkSession
        if model.tables:
            write_tables(model.tables, path)
        metadata = {
            "class": _qualified_class_name(type(model)),
            "uid": model.uid,
            "sparkVersion": spark.version,
            "paramMap": {
                param.name: value for param, value in model.extractParamMap().items()
            },
            "defaultParamMap": {},
            "constants": model.constants,
            "schemas": {
                name: table.schema.jsonValue() for name, table in model.tables.items()
            },
        }
        # Write the metadata last so that a partially saved model cannot be loaded.
        literal_table(spark, [[json.dumps(metadata)]], "json STRING").write.text(
            f"{path}/metadata"
        )


class _TableModelReader(MLReader):
    def __init__(self, model_class: type[TableModel]) -> None:
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> TableModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(
            path, spark, _qualified_class_name(self.model_class)
        )
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in metadata["schemas"].items()
        }
        model = self.model_class(tables, **metadata["constants"])._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def _qualified_class_name(model_class: type) -> str:
    return f"{model_class.__module__}.{model_class.__name__}"
