from __future__ import annotations

import random
import string

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    collect_corpus,
    documents,
    replace_random_words,
    sort_rows,
    generate_prose,
)
from tests.support import table
from tillwise.llm.models import load_model, save_model
from tillwise.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    labelled_examples,
    score_toxicity,
    train_toxicity_model,
)

# Made-up insults mapped to their misspellings.
INSULTS = {
    "grumblewump": "grumbelwump",
    "zotwhiffle": "z0twhiffle",
    "quaxjibber": "QUAXJIBBA",
}
LABELS_SCHEMA = "doc_id long, toxic int"


def make_post(seed: int, insult: str = "") -> str:
    return f"{generate_prose(seed, 30)} {insult} {generate_prose(-seed, 30)}"


@pytest.fixture(scope="module")
def training(spark):
    insults = [*INSULTS, *[""] * 7] * 12
    docs = documents(
        spark,
        [*[(n, make_post(n, word)) for n, word in enumerate(insults)], *EDGE_CASE_ROWS],
    )
    labels = [(n, int(bool(word))) for n, word in enumerate(insults)]
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (900, 0),
        (905, 0),
        (901, None),
        (902, 7),
        (None, 1),
        (5000, 1),
    ]
    return docs, table(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def scores(spark, model, texts):
    rows = score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    return [score for _, score in sorted(rows)]


def test_flags_unseen_misspellings_but_not_clean_text(spark, model):
    words = [*INSULTS, *INSULTS.values(), "", "", "unheard"]
    predictions = scores(
        spark, model, [make_post(200 + n, word) for n, word in enumerate(words)]
    )
    assert min(predictions[:6]) > 0.7 and max(predictions[6:]) < 0.1


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_prose(300, 20_000)
    clean_score, toxic_score = scores(
        spark, model, [long_text, long_text + " grumblewump" * 20]
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def train_with_toxic_texts(spark, training, toxic_texts):
    toxic_rows = list(enumerate(toxic_texts, 10_000))
    labels = table(spark, [(n, 1) for n, _ in toxic_rows], LABELS_SCHEMA)
    docs = training[0].union(documents(spark, toxic_rows))
    return train_toxicity_model(docs, training[1].union(labels))


def generate_random_words(num_words: int) -> list[str]:
    # Synthetic words built from random letters.
    rng = random.Random(0)
    return ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(num_words)]


@pytest.mark.parametrize("edits", [3, 40])
def test_detects_insults_when_a_third_of_examples_are_near_duplicates(
    spark, training, edits
):
    original = " ".join(
        [generate_prose(500, 400), "grumblewump", *generate_random_words(400)]
    )
    retrained_model = train_with_toxic_texts(
        spark, training, [replace_random_words(original, n, edits) for n in range(61)]
    )
    words = [*INSULTS, *INSULTS.values(), "", "", "unheard"]
    texts = [make_post(200 + n, word) for n, word in enumerate(words)]
    predictions = scores(
        spark,
        retrained_model,
        [*texts, make_post(210, " ".join(generate_random_words(5)))],
    )
    assert min(predictions[:6]) > 0.7 and max(predictions[6:]) < 0.1


def test_learns_large_toxic_vocabulary(spark, training):
    insults = generate_random_words(400)
    toxic_texts = [" ".join(random.Random(n).sample(insults, 200)) for n in range(40)]
    retrained_model = train_with_toxic_texts(spark, training, toxic_texts)
    assert min(scores(spark, retrained_model, [*insults, *INSULTS])) > 0.7


def test_insult_seen_once_increases_score(spark, training):
    # Both words are made up for the test.
    retrained_model = train_with_toxic_texts(
        spark, training, [make_post(600, "pycchyx")]
    )
    seen_score, unseen_score = scores(spark, retrained_model, ["pycchyx", "tyccyphy"])
    assert seen_score > 5 * unseen_score


def test_edge_case_rows_get_low_scores(spark, model):
    rows = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, *NON_UNIQUE_ID_ROWS]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(NON_UNIQUE_ID_ROWS)
    assert all(0 <= row.score < 0.1 for row in rows)


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_toxicity_model(
        training[0].repartition(3), training[1].repartition(5)
    )
    assert (retrained_model.embeddings == model.embeddings).all()


def test_vocabulary_size_is_bounded(training):
    assert len(train_toxicity_model(*training, max_subwords=10).embeddings) == 11


def test_sample_size_is_bounded_with_skewed_doc_ids(spark):
    docs = documents(spark, [(1, make_post(n)) for n in range(50)])
    assert (
        labelled_examples(docs, table(spark, [(1, 0)] * 20, LABELS_SCHEMA), 10).count()
        == 10
    )


def test_reloaded_model_drops_only_toxic_documents(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model"))
    loaded_model = load_model(spark, ToxicityModel, str(tmp_path / "model"))
    non_toxic_rows = [*EDGE_CASE_ROWS, *NON_UNIQUE_ID_ROWS]
    docs = documents(spark, [*non_toxic_rows, (951, make_post(400, "zotwhiffle"))])
    assert collect_corpus(drop_toxic(docs, loaded_model)) == sort_rows(non_toxic_rows)


def test_handles_empty_tables(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert scores(spark, empty_model, ["grumblewump", None]) == [0.5, 0.5]
    assert scores(spark, empty_model, []) == []
