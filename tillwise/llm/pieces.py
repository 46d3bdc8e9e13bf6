"""Split texts into overlapping segments such that identical substrings get the same key.

A window's key is the minimum hash of its n-grams, its minimiser (Schleimer et al.,
"Winnowing", 2003). It depends only on the window's bytes, and adjacent windows usually share
it. A segment is a run of windows with the same key. Grouping segments by key therefore
co-locates every occurrence of each of their windows across the whole corpus.

There is roughly one segment per dozen bytes of text, too many for one row each, so they are
shuffled in compressed bundles.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    to_binary_array,
    iter_chunk_slices,
    expand_ranges,
    flatten_bytes,
    group_offsets,
    mix64,
    lengths_to_offsets,
    find_runs,
    window_hashes,
)
from tillwise.llm.compression import compress, decompress

BUNDLE_SCHEMA = "shard int, bundle binary"
# Cap the windows per segment, so segments stay short even in a text that repeats one byte.
MAX_WINDOWS = 255
# Serialisation dtypes of a segment's numeric fields.
_FIELD_DTYPES = (np.int64, np.int64, np.int32, np.uint8, np.bool_, np.uint32)


class Segments(NamedTuple):
    """Segment locations, their 64-bit keys and, where needed, their bytes.

    A ``settled`` segment needs no further comparison.
    """

    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    settled: np.ndarray
    key: np.ndarray
    text: pa.Array

    def take(self, indices: np.ndarray) -> Segments:
        return self._make(column.take(indices) for column in self)

    def where(self, mask: np.ndarray) -> Segments:
        return self.take(np.flatnonzero(mask))

    def settle(self, is_settled: np.ndarray) -> Segments:
        """Mark additional segments as settled and clear their text."""
        settled = self.settled | is_settled
        text = pc.if_else(settled, pa.scalar(b"", self.text.type), self.text)
        return self._replace(settled=settled, text=text)

    def shard_by_key(self, n_shards: int) -> np.ndarray:
        """Assign shards by the key's upper 32 bits. Only the lower 32 bits are serialised."""
        return ((self.key >> np.uint64(32)) % np.uint64(n_shards)).astype(np.int64)

    def shard_by_document(self, n_shards: int) -> np.ndarray:
        return (mix64(self.doc_id.astype(np.uint64)) % np.uint64(n_shards)).astype(
            np.int64
        )


def concat_segments(parts: Sequence[Sequence]) -> Segments:
    *numeric_fields, texts = zip(*parts)
    return Segments(*map(np.concatenate, numeric_fields), pa.concat_arrays(texts))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_segments(
    batch: pa.RecordBatch, width: int, ngram_size: int, with_text: bool
) -> Segments:
    """Segment the text spans given by ``doc_id``, ``variant``, ``start`` and ``text``.

    Windows are ``width`` bytes long, and their minimisers ``ngram_size`` bytes.
    """

    def split_chunk(chunk: pa.RecordBatch) -> list:
        data, offsets = flatten_bytes(chunk["text"])
        keys = np.zeros(len(data), np.uint64)
        minimisers = _sliding_minimum(
            window_hashes(data, ngram_size), width - ngram_size + 1
        )
        keys[: len(minimisers)] = minimisers | np.uint64(1)
        tail_lengths = np.minimum(np.diff(offsets), width - 1)
        keys[expand_ranges(offsets[1:] - tail_lengths, tail_lengths)[1]] = 0
        run_starts, run_ends = find_runs(keys, offsets)
        run_indices, part_indices = expand_ranges(
            0, (run_ends - run_starts - 1) // MAX_WINDOWS + 1
        )
        starts = run_starts[run_indices] + part_indices * MAX_WINDOWS
        window_counts = np.minimum(run_ends[run_indices] - starts, MAX_WINDOWS)

        segment_counts = np.diff(np.searchsorted(starts, offsets))
        shift = chunk["start"].to_numpy() - offsets[:-1]
        sizes = (window_counts + width - 1) * with_text
        return [
            chunk["doc_id"].to_numpy().repeat(segment_counts),
            chunk["variant"].to_numpy().repeat(segment_counts),
            (starts + shift.repeat(segment_counts)).astype(np.int32),
            window_counts.astype(np.uint8),
            np.zeros(len(starts), bool),
            mix64(keys[starts]),
            to_binary_array(
                data[expand_ranges(starts, sizes)[1]], lengths_to_offsets(sizes)
            ),
        ]

    return concat_segments(
        [
            split_chunk(batch[chunk])
            for chunk in iter_chunk_slices(batch["text"], 1 << 17)
        ]
    )


def bundle(segments: Segments, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialise segments into one compressed ``BUNDLE_SCHEMA`` row per non-empty shard."""
    shard_ids, order = np.divmod(
        np.sort(shard_ids << 32 | np.arange(len(shard_ids))), 1 << 32
    )
    *numeric_fields, text = segments.take(order)
    data, offsets = flatten_bytes(text)
    columns = [
        *map(np.asarray, numeric_fields, _FIELD_DTYPES),
        np.diff(offsets).astype(np.int32),
    ]
    bounds = group_offsets(shard_ids)
    payloads = [
        compress(
            *(column[start:end] for column in columns),
            data[offsets[start] : offsets[end]],
        )
        for start, end in pairwise(bounds)
    ]
    target_shards = shard_ids[bounds[:-1]].astype(np.int32)
    return pa.record_batch(
        {"shard": target_shards, "bundle": pa.array(payloads, pa.binary())}
    )


def deserialize_bundles(bundles: pa.Table) -> Segments:
    """Decompress one or more bundles and concatenate their segments."""
    parts = (
        decompress(payload, *_FIELD_DTYPES, np.int32, np.uint8)
        for payload in bundles["bundle"].to_pylist()
    )
    *numeric_fields, lengths, data = map(np.concatenate, zip(*parts))
    return Segments(*numeric_fields, to_binary_array(data, lengths_to_offsets(lengths)))
