"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams are broadcast as a hash set. Tasks hash every n-gram of their
documents, look it up, and verify each hit against the benchmark's words to rule out collisions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    extract_binary_ranges,
    expand_ranges,
    to_list_array,
    map_batches,
    merge_overlaps,
    offsets_to_segment_ids,
    to_struct_array,
    iter_text_chunks,
    top_bits,
    window_hashes,
)
from tillwise.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    restore_document_columns,
    join_annotations,
    exclude_documents,
)
from tillwise.llm.expressions import (
    SPANS_TYPE,
    merge_spans,
    spans_or_empty,
    total_length,
    remove_spans,
)
from tillwise.llm.words import Words, split_words
from tillwise.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_BYTES = 128 << 20
_HITS_SCHEMA = f"""key {DOCUMENT_KEY_TYPE}, n_words long, word_spans {SPANS_TYPE}, spans {SPANS_TYPE},
    item_ids array<string>"""


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct normalised n-gram as ``window``, with the ``item_ids`` containing it."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    items = benchmark.select("item_id", words.alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, ngram_size), " ")
    )
    return (
        items.where(F.size("words") > 0)
        .select("item_id", F.explode(ngrams).alias("window"))
        .groupBy("window")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    )


def _hash_ngrams(windows: pa.Table) -> pa.Table:
    """Add each n-gram's ``width`` and ``hash``, and sort by hash."""
    words = split_words(windows["window"].combine_chunks())
    word_hashes = words.hashes()
    widths = np.diff(words.first)
    hashes = np.zeros(len(windows), np.uint64)
    for width in np.unique(widths):
        indices = np.flatnonzero(widths == width)
        hashes[indices] = window_hashes(word_hashes, int(width))[words.first[indices]]
    return (
        windows.append_column("width", [widths])
        .append_column("hash", [hashes])
        .sort_by("hash")
    )


class _NgramIndex:
    """Per-task lookup index over the broadcast benchmark n-grams."""

    def __init__(self, table: pa.Table):
        self.texts = table["window"].combine_chunks().cast(pa.large_binary())
        self.item_ids = table["item_ids"].combine_chunks()
        self.widths = table["width"].unique().to_pylist()
        self.hashes = table["hash"].to_numpy()
        self.bits = len(table).bit_length() + 5
        self.occupied = np.zeros(1 << self.bits, bool)
        self.occupied[top_bits(self.hashes, self.bits)] = True

    def occurrences(self, words: Words) -> np.ndarray:
        """Return the verified matches as three rows: start word, end word and n-gram index."""
        word_hashes = words.hashes()
        text_ids = offsets_to_segment_ids(words.first)
        word_bytes = extract_binary_ranges(words.data, words.starts, words.ends)
        space = pa.scalar(b" ", pa.large_binary())
        matches = [np.empty((3, 0), np.int64)]
        for width in self.widths:
            hashes = window_hashes(word_hashes, width)
            starts = np.flatnonzero(self.occupied[top_bits(hashes, self.bits)])
            starts = starts[text_ids[starts] == text_ids[starts + width - 1]]
            low, high = (
                self.hashes.searchsorted(hashes[starts], side)
                for side in ("left", "right")
            )
            candidates, ngram_ids = expand_ranges(low, high - low)
            starts = starts[candidates]
            tokens = word_bytes.take((starts[:, None] + np.arange(width)).ravel())
            ngrams = pc.binary_join(
                to_list_array(tokens, np.arange(len(starts) + 1) * width), space
            )
            is_match = pc.equal(ngrams, self.texts.take(ngram_ids)).to_numpy(
                zero_copy_only=False
            )
            matches.append(np.stack([starts, starts + width, ngram_ids])[:, is_match])
        return np.concatenate(matches, axis=1)

    def hits(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(chunk["text"])
        starts, ends, ngram_ids = self.occurrences(words)
        text_ids, ngram_ids = np.unique(
            [words.first.searchsorted(starts, "right") - 1, ngram_ids], axis=1
        )
        items = self.item_ids.take(ngram_ids)
        item_offsets = items.offsets.to_numpy()[
            text_ids.searchsorted(np.arange(len(chunk) + 1))
        ]
        columns = {
            "key": chunk["key"],
            "n_words": np.diff(words.first),
            "word_spans": _ranges_to_spans(starts, ends, words.first),
            "spans": _ranges_to_spans(
                words.starts[starts], words.ends[ends - 1], words.text_offsets
            ),
            "item_ids": to_list_array(items.values, item_offsets),
        }
        return pa.record_batch(columns)


def _ranges_to_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert chunk-relative ranges to merged spans relative to each text."""
    starts, ends = merge_overlaps(starts, ends)
    span_offsets = starts.searchsorted(offsets)
    text_starts = offsets[offsets_to_segment_ids(span_offsets)]
    return to_list_array(
        to_struct_array(start=starts - text_starts, end=ends - text_starts),
        span_offsets,
    )


def _scan_texts(texts: DataFrame, windows: DataFrame) -> DataFrame:
    broadcast_ngrams = texts.sparkSession.sparkContext.broadcast(
        _hash_ngrams(windows.toArrow())
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            _NgramIndex(broadcast_ngrams.value).hits, iter_text_chunks(batches)
        )

    return map_batches(texts, scan_partition, _HITS_SCHEMA)


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_bytes: int
) -> DataFrame:
    """Shard the benchmark n-grams to fit the broadcast limit and scan the documents per shard."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(document_key().alias("key"), "text")
    ngrams = materialize(build_benchmark_ngrams(benchmark, ngram_size), "windows")
    row_bytes = (
        F.octet_length("window") + F.octet_length(F.array_join("item_ids", "    ")) + 32
    )
    num_shards = math.ceil((ngrams.agg(F.sum(row_bytes)).first()[0] or 1) / max_bytes)
    if num_shards == 1:
        return _scan_texts(texts, ngrams)

    shard_id = F.pmod(F.xxhash64("window"), F.lit(num_shards))
    shard_hits = [
        _scan_texts(texts, ngrams.where(shard_id == i)) for i in range(num_shards)
    ]
    list_aggs = [
        F.flatten(F.collect_list(c)).alias(c)
        for c in ("word_spans", "spans", "item_ids")
    ]
    merged_spans = {
        c: merge_spans(F.col(c)["start"], F.col(c)["end"])
        for c in ("word_spans", "spans")
    }
    return (
        reduce(DataFrame.union, shard_hits)
        .groupBy("key", "n_words")
        .agg(*list_aggs, (F.count("*") / num_shards).cast("int").alias("rows"))
        .withColumns(merged_spans)
        .withColumn("rows", F.explode(F.sequence(F.lit(1), "rows")))
        .drop("rows")
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched byte ``spans`` and ``item_ids`` per row.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``ngram_size`` consecutive words of
    an item, or all words of a shorter item. Matching ignores ASCII punctuation and ASCII case.
    ``n_hit`` counts the words covered by any matching n-gram, and ``item_ids`` lists the
    distinct items containing those n-grams, as sorted strings.

    Null and empty texts have no words in either input. An item with a null id produces matches
    but is not listed. A benchmark larger than ``max_broadcast_bytes`` is processed in shards,
    with the same result; otherwise the documents are not shuffled.
    """
    return _find_hits(docs, benchmark, ngram_size, max_broadcast_bytes).select(
        "key.doc_id",
        "n_words",
        total_length(F.col("word_spans")).alias("n_hit"),
        "spans",
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    ngram_size: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the 'documents' or only the 'spans' matched by :func:`compute_benchmark_overlap`.

    A span runs from the start of its first word to the end of its last. Rows without a match,
    including null texts, are returned unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    hits = _find_hits(docs, benchmark, ngram_size, max_broadcast_bytes).where(
        F.size("spans") > 0
    )
    hits = materialize(hits.select("key", "spans").distinct(), "contaminated")
    if remove == "documents":
        return exclude_documents(docs, hits)
    cleaned_text = remove_spans(F.col("doc.text"), spans_or_empty(F.col("spans")))
    return restore_document_columns(
        join_annotations(docs, hits), text=cleaned_text.cast("string")
    )
