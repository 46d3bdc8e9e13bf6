from __future__ import annotations

import itertools

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    collect_corpus,
    documents,
    get_executed_plan,
    generate_prose,
)
from tests.support import table
from tillwise.llm.language import (
    LanguageModel,
    viterbi_decode,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tillwise.llm.models import load_model, save_model

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"north": 400, "south": 300, "east": 200}
    rows = [
        (generate_prose(n, size, lang), lang)
        for n in range(5)
        for lang, size in sizes.items()
    ]
    invalid_rows = [
        (None, "south"),
        ("123", "west"),
        (generate_prose(0, 900, "south"), None),
    ]
    return train_language_model(table(spark, rows + invalid_rows, LABELLED_SCHEMA))


def verdicts(spark, model, texts):
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    return sorted(predictions_df.collect(), key=lambda row: row.doc_id)


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_matches_exhaustive_search(penalty):
    offsets = np.cumsum([0, 0, 6, 1, 0, 7, 3, 7, 0])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in zip(offsets, offsets[1:]):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        path_scores = scores[np.arange(start, end), paths].sum(axis=1)
        path_scores -= penalty * (np.diff(paths) != 0).sum(axis=1)
        assert labels[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_model_orders_languages_by_size_and_excludes_those_without_letters(model):
    assert model.languages == ["north", "south", "east"]


def test_mixed_text_is_segmented_at_language_boundaries(spark, model):
    segments = [
        generate_prose(50, 20),
        generate_prose(51, 60, "south"),
        generate_prose(52, 10, "east"),
        generate_prose(53, 15),
    ]
    text = " ".join(segments)
    (row,) = verdicts(spark, model, [text])
    assert [span.lang for span in row.spans] == ["north", "south", "east", "north"]
    assert [text[span.start : span.end] + "." for span in row.spans] == segments
    letter_counts = [sum(map(str.isalpha, segment)) for segment in segments]
    assert (row.lang_pred, row.score) == (
        "south",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_short_word_switches_language_only_if_script_differs(spark, model):
    texts = [
        f"{generate_prose(60, 20)} {word} {generate_prose(61, 20)}"
        for word in ("ma", "ма")
    ]
    same_script, other_script = verdicts(spark, model, texts)
    assert [span.lang for span in same_script.spans] == ["north"]
    assert [span.lang for span in other_script.spans] == ["north", "east", "north"]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    *letterless, thai = verdicts(spark, model, [None, "", "12 + 3", "́", "ภาษาไทย"])
    assert [row[1:] for row in letterless] == [("und", 0.0, [])] * 4
    assert (thai.lang_pred, thai.score) == ("north", 0.0)


def test_classifies_all_edge_case_rows_without_shuffle(spark, model):
    predictions_df = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, *NON_UNIQUE_ID_ROWS]), model
    )
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(
        NON_UNIQUE_ID_ROWS
    ) and "Exchange" not in get_executed_plan(predictions_df)
    assert all(0 <= row.score <= 1 for row in rows)
    (longest,) = (row for row in rows if row.doc_id == 905)
    assert longest.spans == [(0, len(dict(EDGE_CASE_ROWS)[905]) - 1, "north")]


def test_filter_keeps_confident_predictions_in_target_languages(spark, model):
    multilingual_text = " ".join(
        generate_prose(70, 30, lang) for lang in model.languages
    )
    corpus = [
        (1, generate_prose(71, 30)),
        (2, generate_prose(72, 30, "east")),
        (3, multilingual_text),
        (4, None),
    ]
    docs = documents(spark, corpus)
    assert collect_corpus(filter_by_language(docs, model)) == corpus[:2]
    assert collect_corpus(filter_by_language(docs, model, ["east"])) == corpus[1:2]


def test_empty_tables(spark, model):
    assert verdicts(spark, model, []) == []
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert verdicts(spark, empty_model, ["Some words"]) == [(0, "und", 0.0, [])]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model"))
    loaded = load_model(spark, LanguageModel, str(tmp_path / "model"))
    texts = [
        f"{generate_prose(70, 30, 'south')} {generate_prose(71, 20, 'east')}",
        generate_prose(72, 30),
        None,
    ]
    assert verdicts(spark, loaded, texts) == verdicts(spark, model, texts)
