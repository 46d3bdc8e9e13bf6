"""Save and load trained models as Parquet directories, for reuse across corpora.

Each array of a language, toxicity, quality or label model is stored as one row, in NumPy's
``.npy`` format. Unlike a pickle, it can't execute code when it is loaded.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

Model = TypeVar("Model", bound=tuple)


def _serialise_fields(value: object, name: str) -> Iterator[tuple[str, bytes]]:
    if isinstance(value, tuple):
        for field, field_value in value._asdict().items():
            yield from _serialise_fields(field_value, f"{name}.{field}")
    else:
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        yield name, buffer.getvalue()


def _deserialise_fields(
    target_type: type, name: str, payloads: Mapping[str, bytes]
) -> object:
    if hasattr(target_type, "_fields"):
        fields = get_type_hints(target_type).items()
        return target_type(
            *[
                _deserialise_fields(field_type, f"{name}.{field}", payloads)
                for field, field_type in fields
            ]
        )
    if name not in payloads:
        raise ValueError(f"the stored model has no {name}")
    array = np.load(io.BytesIO(payloads[name]), allow_pickle=False)
    return array if target_type is np.ndarray else array.tolist()


def save_model(spark: SparkSession, model: tuple, path: str) -> None:
    """Write a model to a new directory on any file system that Spark supports."""
    rows = list(_serialise_fields(model, type(model).__name__))
    spark.createDataFrame(rows, "name string, content binary").write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model of a class such as ``LanguageModel``. Raise if the stored class differs."""
    return _deserialise_fields(
        model_class, model_class.__name__, dict(spark.read.parquet(path).collect())
    )
