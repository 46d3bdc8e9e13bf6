"""Tests for the quality rules, the label model and the classifier trained on their labels."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import compute_base_signals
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
from tillwise.llm.label_model import AGAINST, LabelModel, fit_label_model
from tillwise.llm.models import load_model, save_model
from tillwise.llm.quality_classifier import (
    QualityModel,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tillwise.llm.quality_rules import (
    evaluate_quality_rules,
    filter_by_quality_rules,
    text_signals,
)

# Transformations that deliberately corrupt a text to create low-quality test examples.
CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(word + "###" for word in words),
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " ".join(word for word in words[:8] for _ in range(12)),
]


def make_mixed_corpus(base_seed: int) -> list[tuple[int, str]]:
    """Generate 200 clean and 40 corrupted texts; the corrupted ones have negative ids."""
    clean_rows = [(n, generate_prose(base_seed + n, 100)) for n in range(200)]
    return clean_rows + [
        (-1 - n, CORRUPTIONS[n % 4](text.split())) for n, text in clean_rows[:40]
    ]


def test_signals_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<a>",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)
    ]
    corpus = [
        *enumerate([*random_texts, "a a a", "a a a a", "x\nx \nx"]),
        *EDGE_CASE_ROWS,
        *NON_UNIQUE_ID_ROWS,
    ]
    signals_df = text_signals(documents(spark, corpus))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(signals_df))
    expected = [(doc_id, *compute_base_signals(text)) for doc_id, text in corpus]
    assert sort_rows(row[:6] for row in signals_df.collect()) == sort_rows(expected)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    accuracy_draws, coverage_draws = rng.random((2, len(true_labels), 5))
    votes = np.where(accuracy_draws < accuracies, true_labels, -true_labels) * (
        coverage_draws < 0.9
    )
    votes_df = table(spark, votes.tolist(), "a int, b int, c int, d int, e int")
    model = fit_label_model(votes_df.select(F.struct("*").alias("votes")))
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_rules_reject_corrupted_text_but_tolerate_one_negative_vote(spark):
    repeated_lines_doc = (
        500,
        "\n".join(f"{generate_prose(n, 9)}\nHey ho." for n in range(12)),
    )
    corpus = [
        *make_mixed_corpus(0),
        repeated_lines_doc,
        *EDGE_CASE_ROWS[:3],
        *NON_UNIQUE_ID_ROWS,
    ]
    rows = evaluate_quality_rules(documents(spark, corpus)).collect()
    expected = [(n, bool((text or "").strip()) and (n or 0) >= 0) for n, text in corpus]
    assert sort_rows((row.doc_id, row.passed) for row in rows) == sort_rows(expected)
    (flagged_row,) = (row for row in rows if row.doc_id == 500)
    assert flagged_row.votes.repeated_lines == AGAINST


def test_clean_corpus_passes_quality_rules(spark):
    corpus = [(n, generate_prose(n, 20 + 7 * n)) for n in range(60)]
    assert all(
        row.passed for row in evaluate_quality_rules(documents(spark, corpus)).collect()
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    clean_rows = [*make_mixed_corpus(0)[:200], *NON_UNIQUE_ID_ROWS[:-1]]
    blank_rows = [*EDGE_CASE_ROWS[:3], (None, None)]
    corrupted_rows = [
        (doc_id, text)
        for doc_id, (_, text) in zip([None, *range(39)], make_mixed_corpus(0)[200:])
    ]
    filtered_df = filter_by_quality_rules(
        documents(spark, [*clean_rows, *corrupted_rows, *blank_rows])
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(filtered_df))
    assert collect_corpus(filtered_df) == sort_rows(clean_rows)


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(
        spark, [*make_mixed_corpus(0), *EDGE_CASE_ROWS, *NON_UNIQUE_ID_ROWS]
    )
    return train_quality_model(docs, max_examples=200)


def test_classifier_generalises_to_unseen_documents(spark, classifier):
    rows = score_quality(
        documents(spark, make_mixed_corpus(1000)), classifier
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id >= 0) for row in rows)
    assert classifier.labellers.accuracies()["symbols"] > 0.8


def test_classifier_scores_all_edge_case_rows(spark, classifier):
    rows = score_quality(
        documents(spark, [*EDGE_CASE_ROWS, *NON_UNIQUE_ID_ROWS]), classifier
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(NON_UNIQUE_ID_ROWS)
    scores = dict(rows)
    assert [scores[doc_id] for doc_id in (900, 901, 902)] == [0, 0, 0] and scores[
        905
    ] > 0.5
    assert all(0 <= score <= 1 for score in scores.values())


def test_reloaded_classifier_keeps_clean_documents(spark, classifier, tmp_path):
    path = str(tmp_path / "model")
    corpus = [*make_mixed_corpus(1000), *EDGE_CASE_ROWS[:3]]
    save_model(spark, classifier, path)
    loaded = load_model(spark, QualityModel, path)
    assert loaded.labellers.accuracies() == classifier.labellers.accuracies()
    assert collect_corpus(
        filter_by_quality_score(documents(spark, corpus), loaded)
    ) == sort_rows(corpus[:200])
    with pytest.raises(ValueError, match="LabelModel"):
        load_model(spark, LabelModel, path)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    empty_model = train_quality_model(empty_df)
    assert (
        evaluate_quality_rules(empty_df).collect()
        == score_quality(empty_df, empty_model).collect()
        == []
    )
    assert score_quality(documents(spark, [(1, "Words.")]), empty_model).collect() == [
        (1, 0.5)
    ]
