"""Length-bucketed batching with minimal padding.

Every sequence is padded to the upper bound of its bucket. Dynamic programming over the length
histogram finds the bounds that minimise total padding, and each bucket is then split into
batches that stay within a token budget.

:func:`pack_batches` plans the batches from token counts alone, and :func:`pack_documents` fills
them with token ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    expand_ranges,
    to_list_array,
    map_batches,
    iter_text_chunks,
)
from tillwise.llm.pre_tokens import read_tokenizer
from tillwise.llm.tokens import BLOCK_BYTES
from tillwise.operators.joins import get_shuffle_partitions
from tillwise.sources.scratch import materialize


def optimal_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` upper bounds that minimise padding for a length histogram.

    Ties are broken in favour of lower bounds.
    """
    lengths = np.array(sorted(histogram), np.int64)
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    buckets = min(buckets, len(lengths))
    # Minimum padded token count for the first `end` lengths in `k` buckets, and the last split.
    min_cost = np.full((buckets + 1, len(prefix_counts)), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    last_split = np.zeros_like(min_cost)
    for end, bound in enumerate(lengths, start=1):
        costs = min_cost[:-1, :end] + bound * (prefix_counts[end] - prefix_counts[:end])
        min_cost[1:, end], last_split[1:, end] = costs.min(axis=1), costs.argmin(axis=1)

    bounds, end = [], len(lengths)
    for k in range(buckets, 0, -1):
        bounds.append(int(lengths[end - 1]))
        end = last_split[k, end]
    return bounds[::-1]


def split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split each document into consecutive sequences of at most ``max_length`` tokens."""
    total = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(max_length))
    return lengths.select(
        "doc_id", total.alias("total"), F.explode(starts).alias("start")
    ).select(
        "doc_id",
        F.col("start").alias("token_start"),
        F.least(F.col("total") - F.col("start"), F.lit(max_length)).alias("n_tokens"),
    )


def encode_sequences(
    docs: DataFrame, max_length: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the non-empty sequences of :func:`split_into_sequences` with their ``token_ids``.

    The tokenizer runs once per distinct pre-token in a block of texts.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    pre_tokenizer = tokenizer.pre_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, BLOCK_BYTES):
            pre_tokens, text_offsets = pre_tokenizer.split(chunk["text"])
            dict_encoded = pre_tokens.dictionary_encode()
            token_ids = tokenizer.pieces(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            bounds = token_ids.offsets.to_numpy()[text_offsets]
            text_indices, sequence_indices = expand_ranges(
                0, -(-np.diff(bounds) // max_length)
            )
            offsets = np.append(
                bounds[text_indices] + sequence_indices * max_length, bounds[-1]
            )
            columns = {
                "doc_id": chunk["doc_id"].take(text_indices),
                "token_start": sequence_indices * max_length,
                "n_tokens": np.diff(offsets),
                "token_ids": to_list_array(token_ids.values, offsets),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, token_start long, n_tokens long, token_ids array<int>"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), encode, schema
    )


def _with_bucket_positions(sequences: DataFrame) -> DataFrame:
    """Add ``place``, a 0-based row number per ``bucket`` in deterministic pseudo-random order.

    Each bucket is partitioned by hash range, so that no task holds all of a large bucket.
    """
    n_slices = 4 * get_shuffle_partitions(sequences.sparkSession)
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "token_start", "n_tokens"), 32)
    sliced = sequences.withColumn("slice", F.shiftright(row_hash * n_slices, 32))
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice"))
    offsets = sliced.groupBy("bucket", "slice").count()
    offsets = offsets.select(
        "bucket", "slice", (running_total - F.col("count")).alias("before")
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        row_hash, *sequences.columns
    )
    # Safe to broadcast: there is one offset per bucket and slice, regardless of corpus size.
    return sliced.join(F.broadcast(offsets), ["bucket", "slice"]).select(
        *sequences.columns,
        (F.col("before") + F.row_number().over(slice_window) - 1).alias("place"),
    )


def _validate_batch_params(max_length: int, buckets: int, batch_tokens: int) -> None:
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "need a bucket, and a batch with room for a sequence of max_length"
        )


def _assign_batches(sequences: DataFrame, buckets: int, batch_tokens: int) -> DataFrame:
    """Add each sequence's ``bucket``, ``padded_length``, ``batch_id`` and ``slot``."""
    sequences = materialize(sequences, "sequences")
    non_empty = sequences.where("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    bounds = optimal_bucket_bounds(histogram, buckets)

    bucket_sizes = np.bincount(
        np.searchsorted(bounds, list(histogram)), list(histogram.values())
    )
    rows_per_batch = batch_tokens // np.array(bounds, np.int64)
    batch_counts = -(-bucket_sizes.astype(np.int64) // rows_per_batch)
    upper_bound, capacity, first_batch = (
        F.lit([int(value) for value in values]).cast("array<bigint>")
        for values in (bounds, rows_per_batch, np.cumsum(batch_counts) - batch_counts)
    )
    bucketed = non_empty.withColumn(
        "bucket", F.size(F.filter(upper_bound, lambda b: b < F.col("n_tokens")))
    )
    bucket, position = F.col("bucket"), F.col("place")
    packed = _with_bucket_positions(bucketed).select(
        *bucketed.columns,
        upper_bound[bucket].alias("padded_length"),
        (
            first_batch[bucket] + F.call_function("div", position, capacity[bucket])
        ).alias("batch_id"),
        (position % capacity[bucket]).alias("slot"),
    )
    return packed.unionByName(sequences.where("n_tokens = 0"), allowMissingColumns=True)


def pack_batches(
    lengths: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Plan the batches for documents given as ``doc_id`` and ``n_tokens``.

    Returns one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and its ``slot`` in the batch. Long documents are split into
    several sequences without truncation. A batch holds as many padded sequences of one bucket
    as fit into ``batch_tokens``; only a bucket's last batch may hold fewer. Batch ids are
    consecutive from 0 and don't depend on how the input is partitioned.

    A document with no tokens, or a null or negative count, gets one row with 0 tokens and a null
    bucket, batch and slot. Duplicate rows and null ids are packed like any others.
    """
    _validate_batch_params(max_length, buckets, batch_tokens)
    return _assign_batches(
        split_into_sequences(lengths, max_length), buckets, batch_tokens
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    pad_id: int = 0,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Return the batches that :func:`pack_batches` plans for these texts, with ``token_ids``.

    The ids are padded to ``padded_length`` with ``pad_id``, so only the first ``n_tokens``
    should be attended to. When the result is written, each file holds whole batches, sorted by
    slot. A text without tokens, such as a null or empty one, produces no row.
    """
    _validate_batch_params(max_length, buckets, batch_tokens)
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    return (
        _assign_batches(
            encode_sequences(docs, max_length, tokenizer_path), buckets, batch_tokens
        )
        .repartition("batch_id")
        .sortWithinPartitions("batch_id", "slot")
        .withColumn("token_ids", F.concat("token_ids", padding))
    )
