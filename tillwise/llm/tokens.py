"""Exact token counts that run the tokenizer once per distinct pre-token, not once per text.

A subword tokenizer splits text into pre-tokens (roughly words and punctuation) and encodes each
independently. A document's token count is therefore the sum of each pre-token's frequency times
its token count, so documents never need to be encoded to token IDs.

The corpus is read once into blocks of a few thousand documents, each with a vocabulary and a
frequency matrix. The vocabularies are hash-partitioned into shards, each distinct pre-token is
tokenized once, and the counts are joined back to the matrices. A pre-token is shuffled once per
block regardless of its frequency, so there are no hot keys and no broadcast is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    group_offsets,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_ranges,
    to_struct_array,
    iter_text_chunks,
)
from tillwise.llm.compression import compress, decompress
from tillwise.llm.pre_tokens import PreTokenizer, SubwordTokenizer, read_tokenizer
from tillwise.operators.joins import get_shuffle_partitions
from tillwise.sources.scratch import materialize

# Target bytes of input text per block and per vocabulary shard.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 64 << 20
_BLOCK_SCHEMA = """doc_ids array<bigint>, n_bytes array<bigint>, frequencies binary,
    vocabulary array<struct<shard: int, pre_tokens: binary>>"""


def _build_block(
    chunk: pa.RecordBatch, pre_tokenizer: PreTokenizer, num_shards: int
) -> pa.RecordBatch:
    """Build one ``_BLOCK_SCHEMA`` record. Its matrix has a row per pre-token, ordered by shard."""
    pre_tokens, doc_offsets = pre_tokenizer.split(chunk["text"])
    encoded = pre_tokens.dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    shard_ids = (
        hash_ranges(data, offsets[:-1], offsets[1:]) % np.uint64(num_shards)
    ).astype(np.int64)
    shard_ids, order = np.divmod(
        np.sort(shard_ids << 32 | np.arange(len(shard_ids))), 1 << 32
    )
    vocab_idx = np.empty_like(order)
    vocab_idx[order] = np.arange(len(order))
    flat_indices = np.sort(
        vocab_idx[encoded.indices.to_numpy()] * len(chunk)
        + offsets_to_segment_ids(doc_offsets)
    )
    run_offsets = group_offsets(flat_indices)

    data, offsets = flatten_bytes(encoded.dictionary.take(order))
    lengths = np.diff(offsets).astype(np.int32)
    bounds = group_offsets(shard_ids)
    parts = [
        compress(lengths[a:b], data[offsets[a] : offsets[b]])
        for a, b in pairwise(bounds)
    ]
    part_shard_ids = shard_ids[bounds[:-1]].astype(np.int32)
    vocabulary = to_struct_array(
        shard=part_shard_ids, pre_tokens=pa.array(parts, pa.binary())
    )
    n_bytes = pc.binary_length(chunk["text"]).fill_null(0).cast(pa.int64())
    columns = {
        "doc_ids": to_list_array(chunk["doc_id"], [0, len(chunk)]),
        "n_bytes": to_list_array(n_bytes, [0, len(chunk)]),
        "frequencies": [
            compress(
                np.diff(flat_indices[run_offsets[:-1]], prepend=0), np.diff(run_offsets)
            )
        ],
        "vocabulary": to_list_array(vocabulary, [0, len(parts)]),
    }
    return pa.record_batch(columns)


def _count_vocabulary_tokens(
    blocks: DataFrame, tokenizer: SubwordTokenizer
) -> DataFrame:
    """Return each ``block`` with its pre-tokens' token counts as ``pieces``, ordered by shard."""

    def count_shard_tokens(shard: pa.Table) -> pa.Table:
        parts = shard["pre_tokens"].to_pylist()
        lengths, data = zip(*(decompress(part, np.int32, np.uint8) for part in parts))
        pre_tokens = to_binary_array(
            np.concatenate(data), lengths_to_offsets(np.concatenate(lengths))
        )
        encoded = pre_tokens.dictionary_encode()
        token_counts = (
            tokenizer.pieces(encoded.dictionary)
            .value_lengths()
            .take(encoded.indices)
            .to_numpy()
        )
        compressed = [
            compress(token_counts[a:b])
            for a, b in pairwise(lengths_to_offsets(list(map(len, lengths))))
        ]
        return shard.select(["block", "shard"]).append_column("pieces", [compressed])

    # Pin the partition count because tokenizing costs far more than the shuffle size suggests.
    return (
        blocks.select("block", F.inline("vocabulary"))
        .repartitionById(get_shuffle_partitions(blocks.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(count_shard_tokens, "block long, shard int, pieces binary")
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("shard", "pieces")))["pieces"].alias(
                "pieces"
            )
        )
    )


def _sum_document_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply each block's frequency matrix by its token counts to get per-document totals."""
    for block in (row for batch in batches for row in batch.to_struct_array()):
        shard_counts = [
            decompress(part, np.int32)[0] for part in block["pieces"].as_py() or []
        ]
        token_counts = np.concatenate([*shard_counts, [0]])
        doc_ids = block["doc_ids"].values
        deltas, frequency = decompress(block["frequencies"].as_py(), np.int64, np.int64)
        vocab_idx, doc_idx = np.divmod(np.cumsum(deltas), len(doc_ids))
        n_tokens = np.bincount(
            doc_idx, frequency * token_counts[vocab_idx], len(doc_ids)
        ).astype(np.int64)
        columns = {
            "doc_id": doc_ids,
            "n_bytes": block["n_bytes"].values,
            "n_tokens": n_tokens,
        }
        yield pa.record_batch(columns)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row; null or empty text counts 0.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file,
    and is read only on the driver. Counts match that library's, without added special tokens,
    truncation or padding. A special token's string inside a text counts as that token with
    ``tokenizers``, and as ordinary text with ``sentencepiece``.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    pre_tokenizer = tokenizer.pre_tokenizer()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // SHARD_BYTES
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, BLOCK_BYTES):
            yield _build_block(chunk, pre_tokenizer, num_shards)

    # Materialize the blocks so their contents and IDs stay stable across downstream task retries.
    blocks = map_batches(texts, build_blocks, _BLOCK_SCHEMA)
    blocks = materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "frequencies"
    )
    token_counts = _count_vocabulary_tokens(blocks, tokenizer)
    joined = blocks.drop("vocabulary").join(token_counts.hint("merge"), "block", "left")
    return joined.mapInArrow(
        _sum_document_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
