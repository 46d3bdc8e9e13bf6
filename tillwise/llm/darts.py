"""Weighted MinHash signatures, following Christiani, "DartMinHash" (2020).

Each element has a weight-time plane containing random points, called darts. Darts are derived
from hashes alone, so they are the same for every set. A dart hits a set if it falls below the
element's weight in that set. Each dart maps to one coordinate of the signature, and each
coordinate keeps the earliest dart that hit the set. Two sets then agree in a coordinate with
a probability equal to their weighted Jaccard similarity.

Only about ``k ln k`` darts are needed to fill ``k`` coordinates, so a set of ``n`` elements
costs ``n + k ln k`` hashes, compared with ``n * k`` for classic MinHash.
"""

from __future__ import annotations

import math

import numpy as np

from tillwise.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    salt_hashes,
    sum_segments,
    top_bits,
)

# The plane is divided into unit squares, each with a Poisson(1) number of darts.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DARTS_IN_SQUARE = np.searchsorted(
    _POISSON_CDF * 2**16, np.arange(0.5, 2**16)
).astype(np.uint8)


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` hashes per set of weighted 64-bit elements; zeros for an empty set."""
    num_sets = len(offsets) - 1
    set_weights = sum_segments(weights.astype(float), offsets)
    # An element of weight 2.5 covers two full unit strips of the plane and half of the next.
    strip_counts = np.ceil(weights).astype(np.int64)
    element_ids, levels = expand_ranges(0, strip_counts)
    strip_hashes = salt_hashes(elements[element_ids], levels)
    coverage = weights[element_ids] - levels
    strip_offsets = lengths_to_offsets(strip_counts)[offsets]

    signatures = np.zeros(num_sets * num_hashes, np.uint64)
    min_times = np.full(num_sets * num_hashes, np.inf)
    elapsed = np.zeros(num_sets, np.int64)
    pending = np.flatnonzero(set_weights > 0)
    while len(pending):
        step_counts = np.ceil(
            num_hashes * (math.log(num_hashes) + 1) / set_weights[pending]
        ).astype(np.int64)
        pending_idx, strip_ids = expand_ranges(
            strip_offsets[pending], np.diff(strip_offsets)[pending]
        )
        strip_idx, time_steps = expand_ranges(
            elapsed[pending][pending_idx], step_counts[pending_idx]
        )
        square_hashes = salt_hashes(strip_hashes[strip_ids][strip_idx], time_steps)
        square_idx, dart_idx = expand_ranges(
            0, _DARTS_IN_SQUARE[top_bits(square_hashes, 16)]
        )
        darts = salt_hashes(square_hashes[square_idx], dart_idx)
        strip_idx = strip_idx[square_idx]

        position_hashes = mix64(darts)
        is_hit = top_bits(position_hashes, 32) / 2**32 < coverage[strip_ids][strip_idx]
        hit_times = np.where(
            is_hit, time_steps[square_idx] + top_bits(darts, 40) / 2**40, np.inf
        )
        coordinates = (position_hashes.view(np.int64) & 0xFFFFFFFF) * num_hashes >> 32
        slots = (pending[pending_idx] * num_hashes)[strip_idx] + coordinates
        np.minimum.at(min_times, slots, hit_times)
        earliest_hits = np.flatnonzero(is_hit & (min_times[slots] == hit_times))
        signatures[slots[earliest_hits]] = darts[earliest_hits]

        elapsed[pending] += step_counts
        pending = pending[
            np.isinf(min_times.reshape(num_sets, num_hashes)[pending]).any(axis=1)
        ]
    return signatures.reshape(num_sets, num_hashes)
