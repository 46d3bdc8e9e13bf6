"""Suffix array (SA-IS) and longest-common-prefix (LCP) array construction for one text shard.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np

from tillwise.llm.arrays import eight_byte_view, expand_ranges


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int64) + 1, 0))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    # A suffix is S-type if it sorts before the next one, as decided by the next differing symbol.
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = text[run_ends] < text[run_ends + 1]
    is_s_type = np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Induced sorting orders the leftmost S-type (LMS) substrings from any initial order.
    partial_order = _induced_sort(
        text, is_s_type, np.sort(text[lms_positions] << 32 | lms_positions) & 0xFFFFFFFF
    )
    sorted_lms = partial_order[is_lms[partial_order]]
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    ranks = np.empty(len(lms_positions), np.int64)
    ranks[lms_indices] = _rank_lms_substrings(
        text, sorted_lms, np.diff(lms_positions, append=lms_positions[-1])[lms_indices]
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, starts: np.ndarray, end_offsets: np.ndarray
) -> np.ndarray:
    """Dense-rank sorted substrings from 0. They end at ``starts + end_offsets``, inclusive."""
    is_new_rank = np.append(False, end_offsets[1:] != end_offsets[:-1])
    tie_candidates = np.flatnonzero(~is_new_rank)[1:]
    pair_ids, positions = expand_ranges(
        starts[tie_candidates], end_offsets[tie_candidates] + 1
    )
    differs = (
        text[positions]
        != text[
            positions + (starts[tie_candidates - 1] - starts[tie_candidates])[pair_ids]
        ]
    )
    is_new_rank[tie_candidates[pair_ids[differs]]] = True
    return np.cumsum(is_new_rank)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from sorted LMS ones in a forward scan, then S-type in reverse."""
    forward_order = _scan_buckets(text, ~is_s_type, sorted_lms)
    l_suffixes = forward_order[~is_s_type[forward_order]]
    reverse_order = _scan_buckets(
        text.max() - text, np.append(is_s_type[:-1], False), l_suffixes[::-1]
    )
    return np.append(len(text) - 1, reverse_order[::-1])


def _scan_buckets(
    bucket_ids: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan the buckets in order, inserting each suffix's predecessor if it is in ``induce_mask``.

    All slots before the next empty one are final, so they are processed in one vectorised step.
    """
    induced_counts = np.bincount(
        bucket_ids[induce_mask], minlength=bucket_ids.max() + 1
    )
    bucket_sizes = induced_counts + np.bincount(
        bucket_ids[seeds], minlength=len(induced_counts)
    )
    bucket_heads = np.cumsum(bucket_sizes) - bucket_sizes
    slots = np.full(bucket_sizes.sum(), -1)
    slots[np.arange(len(seeds)) + np.cumsum(induced_counts)[bucket_ids[seeds]]] = seeds
    predecessor_buckets = np.append(-1, np.where(induce_mask, bucket_ids, -1)).astype(
        np.int32
    )
    indices = np.arange(len(slots))

    cursor, lookahead = 0, 64
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        gap_index = batch.argmin()
        if batch[gap_index] < 0:
            batch = batch[:gap_index]
        cursor = cursor + len(batch)
        lookahead = 2 * len(batch) + 64
        target_buckets = predecessor_buckets[batch]
        (source_indices,) = (target_buckets >= 0).nonzero()
        if len(source_indices):
            packed_keys = (
                target_buckets[source_indices].astype(np.int64) << 32 | source_indices
            )
            packed_keys.sort()
            target_buckets = packed_keys >> 32
            target_slots = (
                bucket_heads[target_buckets]
                + indices[: len(packed_keys)]
                - target_buckets.searchsorted(target_buckets)
            )
            slots[target_slots] = batch[packed_keys & 0xFFFFFFFF] - 1
            bucket_heads[target_buckets] = target_slots + 1
    return slots


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, in text order.

    If both suffixes follow the same byte, the length is one less than at the previous position.
    Only the remaining, irreducible values are computed by comparison, eight bytes at a time.
    """
    size, positions = len(data), np.arange(len(data))
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_reducible = (positions > 0) & (predecessors % max(size, 1) > 0)
    is_reducible &= np.roll(data, 1) == data[predecessors - 1]

    uint64_view = eight_byte_view(data)
    match_end = positions.copy()
    pending = np.flatnonzero(~is_reducible)
    while len(pending):
        suffix_pos = match_end[pending]
        predecessor_pos = predecessors[pending] + suffix_pos - pending
        diff_bits = uint64_view[suffix_pos] ^ uint64_view[predecessor_pos]
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(suffix_pos, predecessor_pos))
        match_end[pending] += step
        pending = pending[step == 8]
    return np.maximum.accumulate(match_end) - positions
