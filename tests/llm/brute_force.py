"""Brute-force reference implementations of the corpus operators over lists of (doc_id, text)."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

Corpus = Sequence[tuple[int | None, str | None]]


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def remove_repeated_spans(corpus: Corpus, width: int) -> list[tuple]:
    """Return (doc_id, byte length, removed spans, remaining bytes) for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    min_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_doc_ids.setdefault(data[start : start + width], doc_id)
    rows = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if doc_id is not None and min_doc_ids[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"\1" * width
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return rows


def shingle_bag(text: str | None, width: int = 5) -> Counter:
    words = split_normalized_words((text or "").lower())
    return Counter(windows(words, min(width, len(words))) if words else [])


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def find_duplicate_clusters(corpus: Corpus, threshold: float = 0.8) -> dict[int, int]:
    """Map each document to the lowest id in its duplicate cluster.

    Compares all pairs that share a shingle or have identical text.
    """
    bags = {doc_id: shingle_bag(text) for doc_id, text in corpus}
    texts = {doc_id: text or "" for doc_id, text in corpus}
    inverted_index = defaultdict(list)
    for doc_id in sorted(bags):
        for blocking_key in (texts[doc_id], *bags[doc_id]):
            inverted_index[blocking_key].append(doc_id)
    groups = set(map(tuple, inverted_index.values()))
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left, right in {
        pair for ids in groups for pair in itertools.combinations(ids, 2)
    }:
        if right not in clusters[left] and (
            texts[left] == texts[right]
            or similarity(bags[left], bags[right]) >= threshold
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def find_benchmark_hits(
    corpus: Corpus, benchmark: Corpus, width: int = 10
) -> list[tuple]:
    """Return (doc_id, word count, matched word count, matched item ids) for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = split_normalized_words(text)
        for ngram in windows(words, min(width, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    rows = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in corpus:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(windows(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def compute_base_signals(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
