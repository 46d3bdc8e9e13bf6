from __future__ import annotations

import random
from collections.abc import Callable

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    documents,
    sort_rows,
    tokenizer_path,
)
from tillwise.llm.packing import encode_sequences
from tillwise.llm.tokens import count_tokens

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  ̸́'.,=<|>-İΣßé😀日7",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        "The",
        "don",
        "42",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
    *["<|ENDOFTEXT|>", "<s>", "▁", "▁ ", " " * 20],
]
TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def load_reference_encoder(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_fuzz_corpus() -> list[tuple]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(800)
    ]
    return [*enumerate(random_texts), *EDGE_CASE_ROWS, *NON_UNIQUE_ID_ROWS]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_reference_encoder(spark, without_broadcasts, name):
    corpus = make_fuzz_corpus()
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in ((doc_id, text or "") for doc_id, text in corpus)
    ]
    counts_df = count_tokens(documents(spark, corpus), tokenizer_path(name))
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_sequence_token_ids_match_reference_encoder(spark, name):
    corpus = make_fuzz_corpus()
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, offset, len(ids[offset : offset + 16]), ids[offset : offset + 16])
        for doc_id, ids in ((doc_id, encode(text or "")) for doc_id, text in corpus)
        for offset in range(0, len(ids), 16)
    ]
    sequences_df = encode_sequences(documents(spark, corpus), 16, tokenizer_path(name))
    assert sort_rows(sequences_df.collect()) == sort_rows(expected)


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        count_tokens(documents(spark, []), str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")]])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_empty_input_produces_no_tokens(spark, name, corpus):
    actual = count_tokens(documents(spark, corpus), tokenizer_path(name)).collect()
    assert sort_rows(actual) == [(doc_id, 0, 0) for doc_id, _ in corpus]
    assert (
        encode_sequences(documents(spark, corpus), 16, tokenizer_path(name)).collect()
        == []
    )
