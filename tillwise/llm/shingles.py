"""Word shingling and exact weighted Jaccard similarity, computed within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import (
    expand_ranges,
    group_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    salt_hashes,
    window_hashes,
)
from tillwise.llm.words import split_words

# Floating-point tolerance, so that a similarity equal to the threshold always matches.
SIMILARITY_TOLERANCE = 1e-9
_SHINGLE_BITS = np.uint64(48)
_CHUNK_CELLS = 1 << 22


def shingle_counts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts and the per-text offsets.

    Case and ASCII punctuation are ignored. A text with fewer than ``width`` words yields one
    shingle, and a text without words yields none. Supports up to 65,536 texts.
    """
    words = split_words(pc.utf8_lower(texts))
    text_ids = offsets_to_segment_ids(words.first)
    word_counts = np.diff(words.first)
    # Zero-pad each text so that windows do not extend into the next one.
    padded = np.zeros(len(text_ids) + width * len(texts), np.uint64)
    padded[np.arange(len(text_ids)) + width * text_ids] = words.hashes()
    window_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_ids, starts = expand_ranges(
        words.first[:-1] + width * np.arange(len(texts)), window_counts
    )
    hashes = window_hashes(padded, width)[starts] >> np.uint64(64) - _SHINGLE_BITS
    packed_keys = np.sort(text_ids.astype(np.uint64) << _SHINGLE_BITS | hashes)
    bounds = group_offsets(packed_keys)
    shingles = mix64(packed_keys[bounds[:-1]] << np.uint64(64) - _SHINGLE_BITS)
    return (
        shingles,
        np.diff(bounds),
        np.searchsorted(bounds, lengths_to_offsets(window_counts)),
    )


def shingle_occurrence_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each (shingle, occurrence number) pair and the per-text offsets.

    The Jaccard similarity of these sets equals the weighted Jaccard of the shingle counts.
    """
    shingles, counts, offsets = shingle_counts(texts, width)
    shingle_ids, occurrences = expand_ranges(0, counts)
    return (
        salt_hashes(shingles[shingle_ids], occurrences),
        lengths_to_offsets(counts)[offsets],
    )


def similarity_adjacency_matrix(
    texts: pa.Array, width: int, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of pairs meeting ``threshold``. Intended for a few hundred texts."""
    hashes, offsets = shingle_occurrence_hashes(texts, width)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    text_ids = offsets_to_segment_ids(offsets)[is_shared[codes]]
    columns = np.cumsum(is_shared)[codes[is_shared[codes]]] - 1

    intersection = np.zeros((len(texts), len(texts)))
    n_columns = int(is_shared.sum())
    chunk_size = _CHUNK_CELLS // len(texts)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(texts), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[text_ids[in_chunk], columns[in_chunk] - start] = 1
        intersection += incidence @ incidence.T
    sizes = np.diff(offsets)
    return (intersection > 0) & (
        intersection
        >= threshold * (sizes[:, None] + sizes - intersection) - SIMILARITY_TOLERANCE
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. The matrix must be symmetric."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if (new_roots == roots).all():
            return roots
        roots = new_roots[new_roots]
