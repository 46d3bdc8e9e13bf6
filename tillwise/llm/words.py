"""Word tokenization for text chunks, as byte ranges or a lexicon with character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import (
    extract_binary_ranges,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_ranges,
    find_runs,
    window_hashes,
)

_ALL_BYTES = bytes(range(256))
# Lower-cases A-Z and maps non-alphanumeric ASCII characters to 0.
_DEFAULT_TRANSLATION = np.array(
    [b if b > 127 or chr(b).isalnum() else 0 for b in _ALL_BYTES.lower()], np.uint8
)


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` spans words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)


def split_words(
    texts: pa.Array, translation: np.ndarray = _DEFAULT_TRANSLATION
) -> Words:
    """Map bytes through a translation table, then split into words on zero bytes.

    By default A-Z are lower-cased, and ASCII spaces, controls and punctuation are delimiters.
    """
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation.tobytes()), np.uint8)
    starts, ends = find_runs(data != 0, offsets)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


class TokenizedWords(NamedTuple):
    """Lower-cased, dictionary-encoded words; ``entry`` indexes a lexicon of distinct words.

    ``starts`` and ``ends`` are code point offsets relative to the text containing the word.
    """

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entry: np.ndarray
    lexicon: np.ndarray
    lexicon_offsets: np.ndarray

    @property
    def lexicon_size(self) -> int:
        return len(self.lexicon_offsets) - 1

    def character_grams(
        self, sizes: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the lexicon's n-gram hashes and per-entry offsets for each n-gram size.

        Words are padded with boundary markers, so prefixes and suffixes get distinct n-grams.
        """
        lengths = np.diff(self.lexicon_offsets) + 2
        padded = np.zeros(lengths.sum(), np.uint32)
        padded[
            np.arange(len(self.lexicon))
            + 2 * offsets_to_segment_ids(self.lexicon_offsets)
            + 1
        ] = self.lexicon
        remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(padded))
        for size in sizes:
            hashes = window_hashes(padded, size)
            yield hashes[remaining[: len(hashes)] >= size], lengths_to_offsets(
                np.maximum(lengths - size + 1, 0)
            )


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Apply a per-character function to code points, calling it once per distinct character."""
    table = np.zeros(int(code_points.max(initial=127)) + 1, np.uint32)
    present = [
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])),
    ]
    table[present] = [func(chr(code_point)) for code_point in present]
    return table.take(code_points)


def tokenize_words(
    texts: pa.Array, classify_character: Callable[[str], int]
) -> TokenizedWords:
    """Tokenize texts into runs of the same character class; class 0 marks delimiters."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    decoded = [text.decode(errors="replace") for text in encoded]
    offsets = lengths_to_offsets(np.array([len(text) for text in decoded]))
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    starts, ends = find_runs(map_characters(code_points, classify_character), offsets)
    lowered = map_characters(code_points, lambda character: ord(character.lower()[0]))
    words = extract_binary_ranges(lowered, starts, ends).dictionary_encode()
    lexicon, byte_offsets = flatten_bytes(words.dictionary)
    word_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(word_offsets))
    lexicon_idx = words.indices.to_numpy().astype(np.int64)
    return TokenizedWords(
        word_offsets,
        starts - text_starts,
        ends - text_starts,
        lexicon_idx,
        lexicon.view("<u4"),
        byte_offsets // 4,
    )
