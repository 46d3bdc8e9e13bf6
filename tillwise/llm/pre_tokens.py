"""Split text at guaranteed token boundaries and encode the pre-tokens as subword ids."""

from __future__ import annotations

import os
import re
import string
from array import array
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    iter_chunk_slices,
    extract_binary_ranges,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    find_runs,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Sample text used to detect tokenizers whose tokens cross pre-token boundaries.
_PROBE_TEXT = (
    "It's  a well-known fact:\n\n\tx=1, isn't it?  Café (déjà vu)... 2024 of the end. "
)
_CONTEXT_DEPENDENT_ERROR = (
    "this tokenizer doesn't encode words independently of each other"
)
_SPACE = 1
_LETTER = 2
_PUNCTUATION = 4
_PRINTABLE = 8


class PreTokenizer(NamedTuple):
    """Splits text at guaranteed token boundaries: at ASCII whitespace and after a word.

    Text left unsplit here, such as "l'été", is still split by the tokenizer during encoding.
    """

    byte_traits: bytes
    drops_space: bool = False
    opens_with_space: bool = False

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and the per-text offsets into it."""
        if self.opens_with_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        data, offsets = flatten_bytes(texts)
        flags = np.frombuffer(data.tobytes().translate(self.byte_traits), np.uint8)
        left, right = flags[:-1], flags[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (left & _LETTER > 0) & (right & _PUNCTUATION > 0)
        is_boundary[1:-1] |= (left & _PRINTABLE > 0) & (right == _SPACE)
        is_boundary[offsets] = True
        keep_mask = flags != _SPACE if self.drops_space else np.ones(len(data), bool)
        starts, ends = find_runs(keep_mask, is_boundary)
        return extract_binary_ranges(data, starts, ends), np.searchsorted(
            starts, offsets
        )


def _build_byte_flags(whitespace: bytes) -> np.ndarray:
    flags = np.zeros(256, np.uint8)
    flags[0x21:0x7F] = _PRINTABLE
    flags[list(whitespace)] = _SPACE
    return flags


def _decode_pre_tokens(pre_tokens: pa.Array) -> list[str]:
    return [pre_token.decode(errors="replace") for pre_token in pre_tokens.to_pylist()]


class JsonTokenizer(NamedTuple):
    """A tokenizer serialised in the JSON format of the ``tokenizers`` library."""

    definition: str

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the list of token ids for each pre-token."""
        tokenizer = self._load()
        ids = array("i")
        counts = np.zeros(len(pre_tokens), np.int32)
        for chunk in iter_chunk_slices(pre_tokens, 1 << 13):
            words = _decode_pre_tokens(pre_tokens[chunk])
            encoded = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            counts[chunk] = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(words)
            )
            ids.fromlist(encoded.ids)
        return to_list_array(np.asarray(ids), lengths_to_offsets(counts))

    def pre_tokenizer(self) -> PreTokenizer:
        tokenizer = self._load()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        flags = _build_byte_flags(b" \t\n\r")
        flags[list(string.ascii_letters.encode())] |= _LETTER
        flags[
            list(map(ord, set(string.punctuation).difference(*added_tokens)))
        ] |= _PUNCTUATION

        def count_tokens(text: str) -> int:
            return len(tokenizer.encode(text, add_special_tokens=False))

        splitter = PreTokenizer(
            flags.tobytes(), drops_space=count_tokens(" \t\n\r") == 0
        )
        probe = _PROBE_TEXT + "and".join(added_tokens)
        if len(
            self.pieces(splitter.split(pa.array([probe]))[0]).values
        ) != count_tokens(probe):
            raise ValueError(_CONTEXT_DEPENDENT_ERROR)
        return splitter


class SentencePieceTokenizer(NamedTuple):
    """A serialised ``sentencepiece`` model, which implicitly prefixes each text with a space."""

    model: bytes

    def _load(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the list of token ids for each pre-token."""
        processor = self._load()
        ids = array("i")
        counts = np.zeros(len(pre_tokens), np.int32)
        prefix_length = len(processor.encode("a"))
        for chunk in iter_chunk_slices(pre_tokens, 1 << 16):
            # Pre-tokens already have a leading space. Prepend a dummy word to avoid a second one.
            prefixed = [f"a{word}" for word in _decode_pre_tokens(pre_tokens[chunk])]
            encoded = [
                tokens[prefix_length:]
                for tokens in processor.encode(prefixed, num_threads=1)
            ]
            counts[chunk] = list(map(len, encoded))
            ids.extend(chain.from_iterable(encoded))
        return to_list_array(np.asarray(ids), lengths_to_offsets(counts))

    def pre_tokenizer(self) -> PreTokenizer:
        processor = self._load()
        pieces = map(processor.id_to_piece, range(len(processor)))
        if processor.normalize("a") != "▁a" or any(
            re.search("[^▁]▁", piece) for piece in pieces
        ):
            raise ValueError(_CONTEXT_DEPENDENT_ERROR)
        return PreTokenizer(_build_byte_flags(b" ").tobytes(), opens_with_space=True)


SubwordTokenizer = JsonTokenizer | SentencePieceTokenizer


def read_tokenizer(path: str | None = None) -> SubwordTokenizer:
    """Load the tokenizer at ``path``, or the default one from TOKENIZER_DIR if none is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.suffix == ".model":
        return SentencePieceTokenizer(file.read_bytes())
    return JsonTokenizer(file.read_text("utf-8"))
