"""Persist fitted models so that every batch of a corpus is scored with the same model.

Each model is serialized to a single JSON file. Unlike a pickle, loading it executes no code.
"""

from base64 import b64decode, b64encode
from collections.abc import Callable
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tillhouse import storage
from tillhouse.llm.html_extraction import Weights
from tillhouse.llm.personal_data import Detector
from tillhouse.llm.quality import QualityModel

# Bump this version whenever a model's features change, since that invalidates saved parameters.
FORMAT = 1

Model = TypeVar("Model", Weights, Detector, QualityModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write a model to a new file."""
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    payload = {
        "kind": type(model).__name__,
        "format": FORMAT,
        "model": _serialize_value(model),
    }
    storage.write_marker(spark, path, payload)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``, validating its type and format version."""
    payload = storage.read_marker(spark, path)
    if payload is None:
        raise FileNotFoundError(f"no model at {path}")
    if (payload.get("kind"), payload.get("format")) != (model_class.__name__, FORMAT):
        raise ValueError(f"{path} holds no {model_class.__name__} of format {FORMAT}")
    return _deserialize_value(model_class, payload["model"])


def load_or_fit_model(
    spark: SparkSession,
    model_class: type[Model],
    path: str | None,
    fit_fn: Callable[[], Model],
) -> Model:
    """Load the model at ``path``, fitting and saving it first if it does not exist.

    If ``path`` is None, fit the model without saving it.
    """
    if path is None:
        return fit_fn()
    if not storage.exists(spark, path):
        save_model(spark, fit_fn(), path)
    return load_model(spark, model_class, path)


def _serialize_value(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _serialize_value(getattr(value, field.name))
            for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        data = b64encode(value.tobytes()).decode()
        return {"type": value.dtype.str, "shape": value.shape, "data": data}
    if isinstance(value, Weights):
        return [[zone, name, score] for (zone, name), score in sorted(value.items())]
    return value


def _deserialize_value(cls: type, value: Any) -> Any:
    if is_dataclass(cls):
        return cls(
            *(
                _deserialize_value(field.type, value[field.name])
                for field in fields(cls)
            )
        )
    if cls is np.ndarray:
        return np.frombuffer(b64decode(value["data"]), value["type"]).reshape(
            value["shape"]
        )
    if cls is Weights:
        weights = Weights()
        weights.update({(zone, name): score for zone, name, score in value})
        return weights
    return tuple(value) if isinstance(value, list) else value
