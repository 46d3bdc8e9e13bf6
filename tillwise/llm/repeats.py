"""Remove substrings that already occur in an earlier document, using sharded suffix arrays.

A large corpus does not fit in one suffix array, and arbitrary partitioning would miss matches
across partitions. Text is therefore segmented and sharded by content to co-locate equal strings:

1. Exact duplicate documents are handled separately. Their entire text is removed.
2. Only segment keys are shuffled, to find segments whose key occurs in multiple documents. This
   prunes nearly all unique text and never misses a repeated string.
3. The candidate text is shuffled. Each shard builds suffix arrays by induced sorting. Suffixes
   with a long enough common prefix are adjacent, and only the earliest document keeps the match.

Each task first resolves what it can locally, so a passage shared by a third of the corpus is
shuffled to its shard once per task rather than once per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    expand_ranges,
    flatten_bytes,
    group_offsets,
    to_list_array,
    map_batches,
    merge_overlaps,
    offsets_to_segment_ids,
    find_runs,
    to_struct_array,
    iter_text_chunks,
)
from tillwise.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    restore_document_columns,
    split_by_bloom_filter,
    text_digest,
    join_annotations,
    exclude_documents,
)
from tillwise.llm.expressions import (
    SPANS_TYPE,
    byte_range,
    let,
    spans_or_empty,
    align_spans_to_utf8,
    remove_spans,
)
from tillwise.llm.pieces import (
    BUNDLE_SCHEMA,
    Segments,
    bundle,
    split_into_segments,
    concat_segments,
    deserialize_bundles,
)
from tillwise.llm.suffix_array import permuted_lcp_array, suffix_array
from tillwise.operators.joins import lookup_join, get_shuffle_partitions
from tillwise.sources.scratch import materialize

# Target bytes of text per key shard, per candidate text shard, per bundling step within a task,
# and per suffix array.
KEY_SHARD_BYTES = 24 << 20
TEXT_SHARD_BYTES = 8 << 20
BUFFER_BYTES = 8 << 20
ARRAY_BYTES = 1 << 19
_INT64_MAX = np.iinfo(np.int64).max


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each row's group. Group ids are numbered from 0."""
    group_min = np.full(len(group_ids), _INT64_MAX)
    np.minimum.at(group_min, group_ids, values)
    return group_min[group_ids]


def _group_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy()


def _in_multiple_documents(segments: Segments, group_ids: np.ndarray) -> np.ndarray:
    return _min_per_group(group_ids, segments.doc_id) != ~_min_per_group(
        group_ids, ~segments.doc_id
    )


def _find_merged_spans(
    bundles: DataFrame,
    match_fn: Callable[[Segments], Iterator[Segments]],
    width: int,
    n_shards: int,
) -> DataFrame:
    """Run ``match_fn`` per shard and merge matches into maximal ``spans`` per document ``key``."""

    def search_shard(shard_table: pa.Table) -> pa.Table:
        matches = concat_segments(list(match_fn(deserialize_bundles(shard_table))))
        return pa.table(bundle(matches, matches.shard_by_document(n_shards)))

    def merge_spans(shard_table: pa.Table) -> pa.Table:
        segments = deserialize_bundles(shard_table)
        segments = segments.take(np.lexsort((segments.variant, segments.doc_id)))
        bounds = group_offsets(segments.doc_id, segments.variant)
        starts = offsets_to_segment_ids(bounds) << 32 | segments.start
        # Extend each segment by one byte so that adjacent segments are merged too.
        starts, ends = merge_overlaps(starts, starts + segments.windows + width)
        spans = to_struct_array(start=starts & 0xFFFFFFFF, end=ends - 1 & 0xFFFFFFFF)
        key = to_struct_array(
            doc_id=segments.doc_id[bounds[:-1]], variant=segments.variant[bounds[:-1]]
        )
        return pa.table(
            {"key": key, "spans": to_list_array(spans, group_offsets(starts >> 32))}
        )

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Pin the partition count because a bundle takes far more work than its size suggests.
        return df.repartitionById(
            get_shuffle_partitions(df.sparkSession), "shard"
        ).groupBy("shard")

    matches = group_by_shard(
        group_by_shard(bundles).applyInArrow(search_shard, BUNDLE_SCHEMA)
    )
    return matches.applyInArrow(
        merge_spans, f"key {DOCUMENT_KEY_TYPE}, spans {SPANS_TYPE}"
    )


def _find_candidate_spans(texts: DataFrame, width: int, n_shards: int) -> DataFrame:
    """Return each document's byte spans of windows that share a minimiser with another document."""

    def emit_key_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, BUFFER_BYTES):
            segments = split_into_segments(
                chunk, width, math.ceil(width * 0.55), with_text=False
            )
            group_ids = _group_ids(segments.key)
            row_ids = np.arange(len(segments.key))
            is_shared = _in_multiple_documents(segments, group_ids)
            # If a key is already known to be shared, its shard needs only one of its segments.
            route_by_key = ~is_shared | (row_ids == _min_per_group(group_ids, row_ids))
            shard_ids = np.where(
                route_by_key,
                segments.shard_by_key(n_shards),
                segments.shard_by_document(n_shards),
            )
            yield bundle(segments._replace(settled=is_shared), shard_ids)

    def find_shared_segments(segments: Segments) -> Iterator[Segments]:
        yield segments.where(
            segments.settled
            | _in_multiple_documents(segments, _group_ids(segments.key))
        )

    passages = texts.select(
        document_key().alias("key"), F.lit(0).alias("start"), "text"
    )
    # Routing depends on neighbouring segments, so sort to keep task retries deterministic.
    passages = passages.select("key.*", "start", "text").sortWithinPartitions(
        "doc_id", "variant"
    )
    return _find_merged_spans(
        map_batches(passages, emit_key_bundles, BUNDLE_SCHEMA),
        find_shared_segments,
        width,
        n_shards,
    )


def _resolve_duplicate_segments(segments: Segments) -> Segments:
    """Mark segments as resolved if an earlier document has an identical segment."""
    return segments.settle(
        segments.doc_id > _min_per_group(_group_ids(segments.text), segments.doc_id)
    )


def _build_text_bundles(candidates: DataFrame, width: int, n_shards: int) -> DataFrame:
    """Split candidate passages into segments with text and distribute them evenly across shards.

    A short, common phrase can be the minimiser of arbitrarily many distinct windows, causing skew.
    Shard sizes are measured first, and skewed shards are repartitioned by full-window hash.
    """

    def split_batches(
        batches: Iterator[pa.RecordBatch], ngram_size: int, chunk_bytes: int
    ) -> Iterator[Segments]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield _resolve_duplicate_segments(
                split_into_segments(chunk, width, ngram_size, with_text=True)
            )

    def split_by_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[Segments]:
        return split_batches(batches, math.ceil(width * 0.3), BUFFER_BYTES // 2)

    def measure_shard_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(n_shards)
        for segments in split_by_minimisers(batches):
            loads += np.bincount(
                segments.shard_by_key(n_shards),
                pc.binary_length(segments.text),
                n_shards,
            )
        yield pa.record_batch(
            {"shard": np.flatnonzero(loads), "load": loads[loads > 0]}
        )

    partial_loads = map_batches(
        candidates, measure_shard_loads, "shard long, load double"
    )
    loads = dict(partial_loads.groupBy("shard").sum("load").collect())
    skew_threshold = 2 * sum(loads.values()) / n_shards + ARRAY_BYTES // 4
    skewed_shards = [shard for shard, load in loads.items() if load > skew_threshold]

    def bundle_by_shard(segments: Segments) -> pa.RecordBatch:
        doc_shards = segments.shard_by_document(n_shards)
        return bundle(
            segments,
            np.where(segments.settled, doc_shards, segments.shard_by_key(n_shards)),
        )

    def emit_text_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in split_by_minimisers(batches):
            is_skewed = (
                np.isin(segments.shard_by_key(n_shards), skewed_shards)
                & ~segments.settled
            )
            yield bundle_by_shard(segments.where(~is_skewed))
            skewed_batch = pa.record_batch(segments.where(is_skewed)._asdict())
            yield from map(
                bundle_by_shard,
                split_batches([skewed_batch], width, BUFFER_BYTES // 16),
            )

    return map_batches(candidates, emit_text_bundles, BUNDLE_SCHEMA)


def _find_repeated_windows(segments: Segments, width: int) -> Segments:
    """Find runs of windows that also occur in an earlier document, using one suffix array."""
    data, offsets = flatten_bytes(segments.text)
    segment_ids, window_starts = expand_ranges(offsets[:-1], segments.windows)
    doc_ids = np.full(len(data), _INT64_MAX)
    doc_ids[window_starts] = segments.doc_id[segment_ids]

    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp_array(data, suffixes)[suffixes] < width)
    first_doc_ids = np.empty_like(doc_ids)
    group_min = np.minimum.reduceat(doc_ids[suffixes], group_starts)
    first_doc_ids[suffixes] = group_min.repeat(np.diff(group_starts, append=len(data)))

    is_repeat = np.zeros(len(data), bool)
    is_repeat[window_starts] = first_doc_ids[window_starts] < doc_ids[window_starts]
    starts, ends = find_runs(is_repeat, offsets)
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    matches = segments.take(segment_ids).settle(True)
    return matches._replace(
        start=matches.start + starts - offsets[segment_ids], windows=ends - starts
    )


def _verify_candidate_spans(
    candidates: DataFrame, width: int, n_shards: int
) -> DataFrame:
    """Return each document's confirmed repeated byte spans within the candidate passages."""

    def find_repeated_segments(segments: Segments) -> Iterator[Segments]:
        segments = _resolve_duplicate_segments(segments)
        yield segments.where(segments.settled)
        segments = segments.where(~segments.settled)
        segments = segments.where(
            _in_multiple_documents(segments, _group_ids(segments.key))
        )
        n_buckets = segments.text.nbytes // ARRAY_BYTES + 1
        for bucket in range(n_buckets):
            yield _find_repeated_windows(
                segments.where(segments.key % n_buckets == bucket), width
            )

    return _find_merged_spans(
        _build_text_bundles(candidates, width, n_shards),
        find_repeated_segments,
        width,
        n_shards,
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return the ``key`` and repeated byte ``spans`` of each document that contains repeats."""
    if min_bytes < 1:
        raise ValueError("a repeated string has at least one byte")
    size = F.octet_length("text").cast("long")
    texts = docs.select("doc_id", "text").where(
        F.isnotnull("doc_id") & (size >= min_bytes)
    )

    def get_shard_count(sizes: DataFrame, shard_bytes: int) -> int:
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        return max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_bytes / shard_bytes),
        )

    key = document_key().alias("key")
    digest = text_digest().alias("digest")
    digests = materialize(texts.select(key, digest, size.alias("size")), "digests")
    first_doc_ids = digests.groupBy("digest").agg(F.min("key.doc_id").alias("first"))
    full_span = F.array(F.struct(F.lit(0), "size")).cast(SPANS_TYPE).alias("spans")
    duplicates = lookup_join(digests, first_doc_ids, "digest", ["key"]).where(
        "key.doc_id > first"
    )
    duplicates = materialize(duplicates.select("key", full_span).distinct(), "copies")

    originals = exclude_documents(texts, duplicates)
    candidate_spans = _find_candidate_spans(
        originals, min_bytes, get_shard_count(digests, KEY_SHARD_BYTES)
    )
    candidate_spans = materialize(candidate_spans, "suspected")
    keyed = texts.select(key, F.col("text").cast("binary"))
    span_text = byte_range(F.col("text"), F.col("start"), F.col("end"))
    candidates = materialize(
        split_by_bloom_filter(keyed, candidate_spans, "key")[0]
        .join(candidate_spans, "key")
        .select("key.*", "text", F.inline("spans"))
        .select("doc_id", "variant", "start", span_text.alias("text"))
        .withColumn("size", size),
        "suspects",
    )
    return duplicates.union(
        _verify_candidate_spans(
            candidates, min_bytes, get_shard_count(candidates, TEXT_SHARD_BYTES)
        )
    )


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed byte ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a
    document with a lower id. Substrings are matched on the original input and never cross document
    boundaries. Spans are maximal and sorted. They can split a character, so ``kept`` is binary.

    Null text is treated as empty. Repeats within a document, or between rows with the same id,
    are not removed. A row with a null id cannot be ordered, so it is left unchanged and causes no
    removals from other rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    annotated = join_annotations(
        texts, materialize(find_repeated_spans(texts, min_bytes), "repeats")
    )
    text = F.col("doc.text")
    spans = spans_or_empty(F.col("spans"))
    return annotated.select(
        "doc.doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(text, spans).alias("kept"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated substrings as in :func:`remove_repeated_bytes`, preserving all columns.

    Partially repeated characters are kept intact, so the text remains valid UTF-8. Null text stays
    null, and a duplicate of an earlier text becomes empty unless it is shorter than ``min_bytes``.
    """
    annotated = join_annotations(
        docs, materialize(find_repeated_spans(docs, min_bytes), "repeats")
    )
    text = F.col("doc.text")
    spans = align_spans_to_utf8(text, spans_or_empty(F.col("spans")))
    return restore_document_columns(
        annotated,
        text=let(spans, lambda doc_spans: remove_spans(text, doc_spans)).cast("string"),
    )
