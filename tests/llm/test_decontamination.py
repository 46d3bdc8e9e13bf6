from __future__ import annotations

import numpy as np
import pytest

from tests.llm.brute_force import find_benchmark_hits
from tests.llm.support import (
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    collect_corpus,
    documents,
    sort_rows,
    get_executed_plan,
    generate_prose,
)
from tests.support import table
from tillwise.llm import decontamination
from tillwise.llm.arrays import window_hashes
from tillwise.llm.decontamination import compute_benchmark_overlap, decontaminate

QUESTION = generate_prose(1, 30).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[:12])),
    (11, "Étude, number ONE"),
    (11, "Étude, number ONE"),
    (12, None),
    (13, "?!"),
    (None, "nameless item"),
    (14, generate_prose(950, 60)[:150]),
]
CORPUS = [
    (1, "Intro: " + " -- ".join(QUESTION[:14]).upper() + " outro"),
    (2, " ".join(QUESTION[5:14])),
    (3, " ".join(QUESTION[14:19])),
    (4, "An Étude number one; an étude number one. Nameless item!"),
    (5, generate_prose(5, 30_000) + " " + " ".join(QUESTION[-10:] * 2)),
    *EDGE_CASE_ROWS,
    *NON_UNIQUE_ID_ROWS,
]


@pytest.fixture(scope="module")
def tables(spark):
    return documents(spark, CORPUS), table(spark, ITEMS, "item_id long, text string")


def hits(overlap_df):
    return sort_rows(overlap_df.drop("spans").collect())


def test_overlap_matches_brute_force(tables):
    overlap_df = compute_benchmark_overlap(*tables)
    assert "Exchange" not in get_executed_plan(overlap_df)
    assert hits(overlap_df) == sort_rows(find_benchmark_hits(CORPUS, ITEMS))
    assert (1, 16, 14, ["10", "2"]) in hits(overlap_df)


def test_chunked_broadcast_matches_single_broadcast(tables):
    chunked_df = compute_benchmark_overlap(*tables, max_broadcast_bytes=1500)
    assert sort_rows(chunked_df.collect()) == sort_rows(
        compute_benchmark_overlap(*tables).collect()
    )


def test_hash_collisions_cause_no_false_positives(tables, monkeypatch):
    def weak_hashes(values, width):
        return window_hashes(values, width) << np.uint64(60)

    monkeypatch.setattr(decontamination, "window_hashes", weak_hashes)
    assert hits(compute_benchmark_overlap(*tables)) == sort_rows(
        find_benchmark_hits(CORPUS, ITEMS)
    )


def test_removes_contaminated_documents_or_spans(tables):
    clean_rows = [row for row in CORPUS if row[0] not in (1, 4, 5, 950)]
    assert collect_corpus(decontaminate(*tables)) == sort_rows(clean_rows)
    redacted_rows = collect_corpus(decontaminate(*tables, remove="spans"))
    assert len(redacted_rows) == len(CORPUS) and set(clean_rows) < set(redacted_rows)
    assert (
        dict(redacted_rows)[1] == "Intro:  outro"
        and dict(redacted_rows)[4] == "An ; an étude number one. !"
    )
    assert not any(
        n_matched for _, _, n_matched, _ in find_benchmark_hits(redacted_rows, ITEMS)
    )


def test_empty_tables(tables):
    docs, benchmark = tables
    assert hits(compute_benchmark_overlap(docs, benchmark.limit(0))) == sort_rows(
        find_benchmark_hits(CORPUS, [])
    )
    assert collect_corpus(decontaminate(docs.limit(0), benchmark)) == []
