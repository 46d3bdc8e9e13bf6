from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    collect_corpus,
    documents,
    replace_random_words,
    sort_rows,
    generate_prose,
)
from tillwise.llm import repeats
from tillwise.llm.suffix_array import permuted_lcp_array, suffix_array

pytestmark = pytest.mark.usefixtures("without_broadcasts")

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaababa", b"\0" * 9])
)


@given(REPETITIVE_BYTES_STRATEGY.map(b"".join) | st.binary())
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    assert suffixes.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    sorted_suffixes = [b"", *(text[offset:] for offset in suffixes)]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def assert_equals_brute_force(spark, corpus, width):
    rows = repeats.remove_repeated_bytes(documents(spark, corpus), width).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    ]
    assert sort_rows(actual) == sort_rows(remove_repeated_spans(corpus, width))
    return {doc_id: spans for doc_id, _, spans, _ in actual}


def test_removes_repeated_spans_from_duplicates_and_edge_cases(spark):
    source = generate_prose(1, 80)
    corpus = [
        (10, source),
        (11, f"[{source[5:54]}]"),
        (12, f"<{source[5:55]}>"),
        (13, source[:60] + source[200:260]),
        (14, source[100:130]),
        (15, source[130:160]),
        (16, generate_prose(2, 20) * 3),
        (17, "é" * 30 + "à"),
        (18, "é" * 31),
        (19, "a" * 700),
        *[(20 + n, replace_random_words(source, n, n % 3)) for n in range(30)],
        (990, replace_random_words(dict(EDGE_CASE_ROWS)[905], 0, 500)),
        (None, source),
        (991, source[:300]),
        (991, source[:300]),
        (991, "Intro " + source[150:]),
        *EDGE_CASE_ROWS,
        *NON_UNIQUE_ID_ROWS,
    ]
    spans = assert_equals_brute_force(spark, corpus, 50)
    assert [spans[n] for n in range(10, 17)] == [
        [],
        [],
        [(1, 51)],
        [(0, 120)],
        [],
        [],
        [],
    ]
    assert spans[18] == [(0, 62)] and spans[906] == [(0, 40_000)]


@pytest.mark.parametrize("width", [1, 9])
def test_random_small_alphabet_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(80)]
    assert_equals_brute_force(spark, list(enumerate(texts)), width)


def test_handles_frequent_phrase_exceeding_shard_size(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 2048)
    monkeypatch.setattr(repeats, "TEXT_SHARD_BYTES", 1024)
    phrase = "all rights reserved by the makers of it"
    texts = [
        f"{generate_prose(n % 150, 4)} {phrase} {generate_prose(-n, 4)}"
        for n in range(400)
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 50)


def test_deduplication_preserves_partially_repeated_utf8_characters(spark):
    passage = generate_prose(1, 30)
    # In UTF-8, "é" and "ĩ" share their last byte, and the two emoji share their first three.
    unchanged = [(1, f"é{passage}😀"), *EDGE_CASE_ROWS[:5], *NON_UNIQUE_ID_ROWS]
    docs = documents(spark, [*unchanged, (2, f"Xĩ{passage}😁Y"), (3, f"é{passage}😀")])
    actual = collect_corpus(repeats.deduplicate_substrings(docs))
    assert actual == sort_rows([*unchanged, (2, "Xĩ😁Y"), (3, "")])


def test_handles_empty_table(spark):
    assert assert_equals_brute_force(spark, [], 50) == {}
