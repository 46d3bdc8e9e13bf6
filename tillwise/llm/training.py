"""Shared text classifier utilities: bounded sampling, sparse matrices and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import to_list_array, offsets_to_segment_ids, to_struct_array

SPARSE_ROW_TYPE = "array<struct<feature: int, value: float>>"


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of up to ``limit`` rows with a broadcast hint."""
    return F.broadcast(df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(limit))


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray, num_features: int) -> SparseRows:
        rows = column.combine_chunks()
        feature, value = (field.to_numpy() for field in rows.flatten().flatten())
        row = offsets_to_segment_ids(rows.offsets.to_numpy())
        return cls(row, feature.astype(np.int64), value, (len(rows), num_features))

    def to_arrow(self) -> pa.Array:
        """Return one ``SPARSE_ROW_TYPE`` value per text, summing duplicate entries."""
        flat_indices, inverse = np.unique(
            self.row * self.shape[1] + self.feature, return_inverse=True
        )
        row, feature = np.divmod(flat_indices, self.shape[1])
        value = np.bincount(inverse, self.value).astype(np.float32)
        entries = to_struct_array(feature=feature.astype(np.int32), value=value)
        return to_list_array(
            entries, np.searchsorted(row, np.arange(self.shape[0] + 1))
        )

    def dot(self, feature_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, feature_values[self.feature] * self.value, self.shape[0]
        )

    def transposed_dot(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.feature, row_values[self.row] * self.value, self.shape[1]
        )


def optimise_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, (first_moment, second_moment), gradient in zip(
            parameters, moments, compute_gradients()
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
