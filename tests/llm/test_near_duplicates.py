from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import find_duplicate_clusters, shingle_bag, similarity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    collect_corpus,
    documents,
    replace_random_words,
    sort_rows,
    generate_prose,
)
from tillwise.llm.arrays import mix64
from tillwise.llm.darts import compute_dart_signatures
from tillwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from tillwise.llm.shingles import similarity_adjacency_matrix

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def collect_cluster_ids(spark, corpus, config=SimilarityConfig()):
    rows = near_duplicate_clusters(documents(spark, corpus), config).collect()
    assert len(rows) == len(corpus) and all(
        r.keep == (r.doc_id == r.class_id) for r in rows
    )
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize("size, scale", [(3, 0.2), (40, 3.0), (20_000, 1.5)])
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    weights_a, weights_b = np.random.default_rng(size).exponential(scale, (2, size))
    elements = np.tile(mix64(np.arange(1, size + 1, dtype=np.uint64)), 2)
    offsets = np.array([0, size, size, 2 * size])
    sig_a, sig_empty, sig_b = compute_dart_signatures(
        elements, np.append(weights_a, weights_b), offsets, 4096
    )
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (sig_a == sig_b).mean() == pytest.approx(jaccard, abs=0.03)
    assert sig_a.all() and not sig_empty.any()
    assert (
        compute_dart_signatures(elements[:size], weights_a, offsets[:2], 4096)[0]
        == sig_a
    ).all()


def test_exact_similarity_counts_repeated_shingles_with_inclusive_threshold():
    words = [f"w{n}" for n in range(14)]
    texts = [" ".join(words[:n]) for n in (14, 12, 11)]
    texts += ["a b c d e " * n for n in (10, 9, 3)] + ["Hi, you!", "hi you", "", None]
    bags = list(map(shingle_bag, texts))
    assert similarity(bags[0], bags[1]) == 0.8
    expected = np.array(
        [[similarity(left, right) >= 0.8 for right in bags] for left in bags]
    )
    assert (
        np.triu(similarity_adjacency_matrix(pa.array(texts), 5, 0.8), 1)
        == np.triu(expected, 1)
    ).all()


def test_clusters_match_brute_force(spark):
    edit_chain = [generate_prose(1, 200)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    variants = [
        replace_random_words(generate_prose(2, 150), n_edits, n_edits)
        for n_edits in range(9)
    ]
    texts = [
        *reversed(edit_chain),
        *variants,
        *[generate_prose(3, 30)] * 40,
        generate_prose(3, 30).upper(),
        "?",
        "!",
    ]
    corpus = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (990, replace_random_words(dict(EDGE_CASE_ROWS)[905], 0, 100)),
    ]
    cluster_ids = collect_cluster_ids(spark, corpus)
    assert cluster_ids == find_duplicate_clusters(corpus)
    assert cluster_ids[8] == 0 and cluster_ids[990] == 905 and cluster_ids[901] == 900


def test_finds_all_duplicates_in_multi_block_buckets(spark):
    footer = generate_prose(10, 60)
    close_variants = [
        replace_random_words(generate_prose(11, 120), n, 1) for n in range(60)
    ]
    distant_variants = [
        replace_random_words(generate_prose(11, 120), n, 4) for n in range(100, 130)
    ]
    boilerplate_texts = [f"{generate_prose(n, 12)} {footer}" for n in range(20, 60)]
    texts = [
        *close_variants,
        *distant_variants,
        *boilerplate_texts,
        *[text + " end" for text in boilerplate_texts[::7] + distant_variants[::9]],
    ]
    corpus = list(enumerate(texts))
    # A few short LSH bands produce large buckets and give each true pair few chances to collide.
    large_bucket_config = SimilarityConfig(bands=6, rows=1, block_rows=4)
    assert collect_cluster_ids(
        spark, corpus, large_bucket_config
    ) == find_duplicate_clusters(corpus)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    corpus = [
        (5, generate_prose(1, 100)),
        (3, replace_random_words(generate_prose(1, 100), 0, 1)),
        (7, ""),
        *NON_UNIQUE_ID_ROWS,
    ]
    deduplicated = collect_corpus(drop_near_duplicates(documents(spark, corpus)))
    assert deduplicated == sort_rows([corpus[1], *NON_UNIQUE_ID_ROWS[1:]])


def test_empty_table(spark):
    assert collect_cluster_ids(spark, []) == {}
