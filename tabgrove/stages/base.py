"""Base class for stages that store parameters and fitted state as dataclass fields, in Spark ML's save layout."""

import dataclasses
import importlib
import time
from functools import reduce
from itertools import count
from typing import Self

import pyarrow as pa
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabgrove.sources import files

# `PipelineModel.load` reads a stage's class name from this file.
_METADATA_FILE = "metadata/part-00000"


class Stage(MLWritable, MLReadable):
    """Persistence mixin for a dataclass that is also an `Estimator` or a `Transformer`.

    Adds `save` and `load`, standalone or inside a `Pipeline`. Fields may hold JSON values, DataFrames, Arrow tables,
    other dataclasses, Spark ML stages, and functions that can be imported by name. Like Spark's own loader, `load`
    imports the objects named in the saved metadata, so only load from trusted paths.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _StageReader(cls)


def _get_import_path(obj: object) -> str:
    if "<" in getattr(obj, "__qualname__", "<unnamed>"):
        raise ValueError(f"Cannot save {obj!r}: define it at the top level of a module")
    return f"{obj.__module__}:{obj.__qualname__}"


def _import_object(path: str):
    module, _, name = path.partition(":")
    return reduce(getattr, name.split("."), importlib.import_module(module))


def _serialize_stage(spark: SparkSession, stage_dir: str, stage: Stage) -> dict:
    """Serialize a stage to a JSON dict. Tables and non-dataclass stages go to numbered subdirectories it references."""
    part_names = (f"part-{index}" for index in count())

    def serialize(value: object) -> object:
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: serialize(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {"dataclass": _get_import_path(type(value)), "fields": fields}
        if isinstance(value, pa.Table):
            return {"arrow": serialize(spark.createDataFrame(value))}
        if isinstance(value, DataFrame):
            name = next(part_names)
            value.write.parquet(f"{stage_dir}/{name}")
            return {"table": name, "schema": value.schema.jsonValue()}
        if isinstance(value, MLWritable):
            name = next(part_names)
            value.save(f"{stage_dir}/{name}")
            return {"stage": name, "class": _get_import_path(type(value))}
        if isinstance(value, dict):
            return {"items": serialize(list(value.items()))}
        if isinstance(value, (list, tuple)):
            return [serialize(item) for item in value]
        return {"function": _get_import_path(value)} if callable(value) else value

    return serialize(stage)


def _deserialize_stage(spark: SparkSession, stage_dir: str, state: object) -> object:
    def deserialize(node: object) -> object:
        match node:
            case {"dataclass": path, "fields": fields}:
                return _import_object(path)(
                    **{name: deserialize(value) for name, value in fields.items()}
                )
            case {"arrow": table}:
                return deserialize(table).toArrow()
            case {"table": name, "schema": schema}:
                return spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{stage_dir}/{name}"
                )
            case {"stage": name, "class": path}:
                return _import_object(path).load(f"{stage_dir}/{name}")
            case {"items": items}:
                return dict(deserialize(items))
            case {"function": path}:
                return _import_object(path)
            case list():
                return [deserialize(item) for item in node]
        return node

    return deserialize(state)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stage_type = type(self.stage)
        metadata = {
            "class": f"{stage_type.__module__}.{stage_type.__qualname__}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": self.stage.uid,
            "paramMap": {},
            "defaultParamMap": {},
            "state": _serialize_stage(spark, path, self.stage),
        }
        files.write_json(spark, f"{path}/{_METADATA_FILE}", metadata)


class _StageReader(MLReader):
    def __init__(self, stage_type: type):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> Stage:
        metadata = files.read_json(self.sparkSession, f"{path}/{_METADATA_FILE}")
        stage = _deserialize_stage(self.sparkSession, path, metadata["state"])
        if not isinstance(stage, self.stage_type):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self.stage_type.__name__}"
            )
        stage.uid = metadata["uid"]
        return stage
