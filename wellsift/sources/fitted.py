"""Serialization of the library's fitted operators and models.

Fitted objects are dataclasses. Scalars are saved to one human-readable JSON file, arrays to one NumPy archive,
DataFrames to Parquet and MLlib models in their native format. Loading never executes stored code.
"""

from __future__ import annotations

import dataclasses
import importlib
import io
import json

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wellsift.distributed.files import Folder
from wellsift.distributed.parallel import map_concurrently

TRUSTED_MODULES = ("wellsift.", "pyspark.ml.")


def _class_path(value: object) -> str:
    return f"{type(value).__module__}:{type(value).__qualname__}"


def _resolve_class(path: str) -> type:
    module, _, name = path.partition(":")
    cls = (
        getattr(importlib.import_module(module), name, None)
        if module.startswith(TRUSTED_MODULES)
        else None
    )
    if not (
        isinstance(cls, type)
        and (dataclasses.is_dataclass(cls) or issubclass(cls, MLWritable))
    ):
        raise ValueError(f"{path} is not a fitted type of this library")
    return cls


def save_fitted(fitted: object, folder: Folder) -> None:
    """Save a fitted object, or nested lists, tuples and dicts of fitted objects, to a new directory."""
    arrays: dict[str, np.ndarray] = {}
    tables: dict[str, DataFrame] = {}
    models: dict[str, MLWritable] = {}

    def register_artifact(artifacts: dict, prefix: str, value: object) -> str:
        name = f"{prefix}-{len(artifacts)}"
        artifacts[name] = value
        return name

    def encode(value: object) -> object:
        if isinstance(value, np.ndarray):
            return {"array": register_artifact(arrays, "array", value)}
        if isinstance(value, DataFrame):
            return {
                "table": register_artifact(tables, "table", value),
                "schema": value.schema.jsonValue(),
            }
        if isinstance(value, MLWritable):
            return {
                "model": register_artifact(models, "model", value),
                "type": _class_path(value),
            }
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: encode(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {"type": _class_path(value), "fields": fields}
        if isinstance(value, dict):
            return {"entries": {key: encode(item) for key, item in value.items()}}
        if isinstance(value, (list, tuple)):
            return [encode(item) for item in value]
        return value.item() if isinstance(value, np.generic) else value

    json_bytes = json.dumps(encode(fitted), indent=1).encode()
    map_concurrently(
        folder.spark,
        lambda name: tables[name].write.parquet(folder.path_of(name)),
        tables,
    )
    map_concurrently(
        folder.spark, lambda name: models[name].save(folder.path_of(name)), models
    )
    if arrays:
        archive = io.BytesIO()
        np.savez(archive, **arrays)
        folder.write("arrays.npz", archive.getvalue())
    folder.write("fitted.json", json_bytes)


def load_fitted(folder: Folder):
    """Load an object saved by `save_fitted`. Lists are restored as tuples."""
    arrays = (
        np.load(io.BytesIO(folder.read("arrays.npz")))
        if folder.has("arrays.npz")
        else {}
    )

    def decode(encoded: object):
        match encoded:
            case {"array": name}:
                return arrays[name]
            case {"table": name, "schema": schema}:
                return folder.spark.read.schema(StructType.fromJson(schema)).parquet(
                    folder.path_of(name)
                )
            case {"model": name, "type": path}:
                return _resolve_class(path).load(folder.path_of(name))
            case {"type": path, "fields": fields}:
                return _resolve_class(path)(
                    **{name: decode(item) for name, item in fields.items()}
                )
            case {"entries": entries}:
                return {key: decode(item) for key, item in entries.items()}
            case list():
                return tuple(decode(item) for item in encoded)
        return encoded

    return decode(json.loads(folder.read("fitted.json")))
