"""Integration tests for the queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    NON_UNIQUE_ID_ROWS,
    tokenizer_path,
)
from tests.support import get_supplied_data_dir
from tillwise.llm import queries

PII_PATTERN = re.compile(
    r"[\w.]+@[\w.]+\w|\d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\d{16}|\b[\da-f]{40}\b"
)


def stored(data_dir, name: str) -> dict:
    """Read a Parquet table into a dict of rows keyed by the first column."""
    rows = pq.read_table(f"{data_dir}/{name}").to_pylist()
    return {next(iter(row.values())): row for row in rows}


def read_texts(data_dir, name: str = "documents.parquet") -> list[tuple]:
    return [(key, row["text"]) for key, row in stored(data_dir, name).items()]


def run_query_by_doc_id(query, spark, scale: str = "sf0.001") -> dict:
    rows = query(spark, get_supplied_data_dir(scale)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        dict(read_texts(get_supplied_data_dir(scale)))
    )
    return {row.doc_id: row for row in rows}


def compute_expected_token_counts(corpus) -> dict[int, int]:
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in corpus
    }


def share(flags) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


@pytest.fixture(scope="module")
def corpus():
    return read_texts(get_supplied_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def labels():
    return stored(get_supplied_data_dir("sf0.01"), "labels.parquet")


def test_language_accuracy_on_held_out_documents(spark):
    results = run_query_by_doc_id(queries.document_languages, spark, "sf0.01")
    docs = stored(get_supplied_data_dir("sf0.01"), "documents.parquet")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results.items()
    )
    held_out_rows = [row for row in results.values() if row.held_out]
    assert (
        share(row.lang_pred == docs[row.doc_id]["lang"] for row in held_out_rows) > 0.98
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, labels):
    results = run_query_by_doc_id(queries.document_toxicity, spark, "sf0.01")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in results.items()
    )
    held_out_pairs = [
        (row["toxic"], results[doc_id].predicted)
        for doc_id, row in labels.items()
        if results[doc_id].held_out
    ]
    assert share(predicted for toxic, predicted in held_out_pairs if toxic) > 0.75
    assert share(toxic for toxic, predicted in held_out_pairs if predicted) > 0.9


def test_near_duplicates(spark, corpus):
    results = run_query_by_doc_id(queries.near_duplicate_documents, spark)
    assert {
        doc_id: row.class_id for doc_id, row in results.items()
    } == brute_force.find_duplicate_clusters(corpus)


def test_replaces_pii_and_leaves_clean_texts_unchanged(spark, corpus):
    results = run_query_by_doc_id(queries.pseudonymised_documents, spark)
    for doc_id, text in corpus:
        pii_values = PII_PATTERN.findall(text)
        assert (
            (results[doc_id].text != text)
            == bool(pii_values)
            == (results[doc_id].n_replaced > 0)
        )
        assert not any(value in results[doc_id].text for value in pii_values)


def test_repeated_passages(spark, corpus):
    results = run_query_by_doc_id(queries.repeated_passages, spark)
    for doc_id, size, spans, remaining_bytes in brute_force.remove_repeated_spans(
        corpus, 50
    ):
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert results[doc_id][1:5] == (
            size,
            size - len(remaining_bytes),
            len(spans),
            digest,
        )


def test_token_counts_and_batches(spark, corpus):
    results = run_query_by_doc_id(queries.document_token_counts, spark)
    expected_counts = compute_expected_token_counts(corpus)
    assert all(
        results[doc_id][2:] == (count, count > 2048)
        for doc_id, count in expected_counts.items()
    )
    batches_df = queries.training_batches(spark, get_supplied_data_dir("sf0.001"))
    assert (
        dict(batches_df.groupBy("doc_id").sum("n_tokens").collect()) == expected_counts
    )


def test_padded_batches_preserve_token_ids(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    token_ids_by_doc = {doc_id: [] for doc_id, _ in corpus}
    for row in sorted(
        queries.padded_batches(spark, get_supplied_data_dir("sf0.001")).collect()
    ):
        token_ids_by_doc[row.doc_id] += row.token_ids[: row.n_tokens]
    assert token_ids_by_doc == {
        key: tokenizer.encode(text, add_special_tokens=False).ids
        for key, text in corpus
    }


def test_quality_rules_agree_with_unseen_labels(spark, labels):
    results = run_query_by_doc_id(queries.quality_rule_verdicts, spark, "sf0.01")
    for doc_id, text in read_texts(get_supplied_data_dir("sf0.01")):
        row = results[doc_id]
        assert row[1:6] == brute_force.compute_base_signals(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    base_passed_ids = [key for key in labels if not results[key].base_failed]
    assert (
        share(results[key].kept == labels[key]["quality"] for key in base_passed_ids)
        > 0.98
    )


def test_classifier_agrees_with_unseen_labels(spark, labels):
    results = run_query_by_doc_id(queries.document_quality_scores, spark, "sf0.01")
    assert (
        share(results[doc_id].kept == row["quality"] for doc_id, row in labels.items())
        > 0.97
    )


def test_contamination(spark, corpus):
    results = run_query_by_doc_id(queries.benchmark_contamination, spark)
    benchmark = read_texts(get_supplied_data_dir("sf0.001"), "benchmark.parquet")
    for doc_id, n_words, n_matched, item_ids in brute_force.find_benchmark_hits(
        corpus, benchmark
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert results[doc_id][1:6] == (
            n_words,
            n_matched,
            len(item_ids),
            digest,
            n_matched > 0,
        )


def test_each_pipeline_stage_consumes_previous_output(spark, tmp_path):
    sample = pq.read_table(f"{get_supplied_data_dir('sf0.001')}/documents.parquet")
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*EDGE_CASE_ROWS, *NON_UNIQUE_ID_ROWS[:2]]
    ]
    docs = pa.concat_tables(
        [sample, sample[:3], pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    for name in CLASHING_COLUMNS:
        docs = docs.append_column(name, [[name] * len(docs)])
    pq.write_table(docs, tmp_path / "documents.parquet")
    benchmark = pq.read_table(f"{get_supplied_data_dir('sf0.001')}/benchmark.parquet")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    output_dir = tmp_path / "out"
    plan = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        pq.read_table(output_dir / name).schema.equals(docs.schema)
        for name in stage_names
    )
    language_filtered, deduplicated, decontaminated, pseudonymised = (
        dict(read_texts(output_dir, name)) for name in stage_names
    )
    assert (
        not language_filtered.keys() & {900, 901, 902, 903}
        and share(doc_id in language_filtered for doc_id in range(200)) > 0.98
    )
    assert deduplicated.keys() == set(
        brute_force.find_duplicate_clusters(language_filtered.items()).values()
    )
    benchmark_hits = brute_force.find_benchmark_hits(
        deduplicated.items(), read_texts(tmp_path, "benchmark.parquet")
    )
    assert decontaminated == {
        doc_id: language_filtered[doc_id]
        for doc_id, _, n_matched, _ in benchmark_hits
        if not n_matched
    }
    assert (
        len(language_filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(pseudonymised)
    )
    assert all(
        (pseudonymised[doc_id] != text) == bool(PII_PATTERN.search(text))
        for doc_id, text in decontaminated.items()
    )
    assert dict(
        plan.groupBy("doc_id").sum("n_tokens").collect()
    ) == compute_expected_token_counts(pseudonymised.items())


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(f"{get_supplied_data_dir('sf0.001')}/{name}")[:0],
            tmp_path / name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
