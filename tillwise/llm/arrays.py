"""Flat NumPy views of Arrow text, so that tasks never loop over words or bytes in Python.

Variable-length segments are stored as one array of values plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import apply_defaults

# Default unless set on the session. An executor holds several copies of a batch per task.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Tasks process about this much text at a time, which bounds the size of temporary arrays.
CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, row_cost: int = 16
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each. A much longer text ends its chunk."""
    costs = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_cost
    cost_offsets = lengths_to_offsets(costs)
    chunk_ids = (
        cost_offsets[:-1]
        * round(cost_offsets[-1] / chunk_bytes)
        // max(cost_offsets[-1], 1)
    )
    return itertools.starmap(
        slice, itertools.pairwise(group_offsets(chunk_ids).tolist())
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    row_cost: int = 16,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[s]) for s in iter_chunk_slices(texts, chunk_bytes, row_cost)]
        )

    apply_defaults(SparkSession.active(), BATCH_SETTINGS)
    return F.arrow_udf(apply_in_chunks, return_type)(text)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to long texts."""
    apply_defaults(df.sparkSession, BATCH_SETTINGS)
    return df.mapInArrow(func, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each value's range index, and the values."""
    offsets = lengths_to_offsets(lengths)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    totals = np.zeros((len(non_empty), *values.shape[1:]), sums.dtype)
    totals[non_empty] = sums
    return totals


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_runs(
    labels: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of equal nonzero labels, split at ``split_points``."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[split_points] = True
    in_run = labels.astype(bool, copy=False)
    return (
        np.flatnonzero(in_run & is_boundary[:-1]),
        np.flatnonzero(in_run & is_boundary[1:]) + 1,
    )


def merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open ranges. Adjacent ranges are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_binary_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract ranges of ``data`` as a binary array. The ranges must be sorted and not overlap."""
    with_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each pair of a hash and a small integer salt."""
    return mix64(hashes + (salts.astype(np.uint64) + np.uint64(1)) * HASH_MULTIPLIER)


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return each hash's top bits as an index into a table of ``2 ** num_bits`` entries."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded uint64 starting at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    block_counts = (ends - starts + 7) >> 3
    range_ids, block_ids = expand_ranges(0, block_counts)
    positions = starts[range_ids] + 8 * block_ids
    remaining = ends[range_ids] - positions
    blocks = eight_byte_view(data)[positions] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    return sum_segments(
        salt_hashes(blocks, remaining), lengths_to_offsets(block_counts)
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeated doubling."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined *= HASH_MULTIPLIER + np.uint64(2 * covered)
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return mix64(hashes)
