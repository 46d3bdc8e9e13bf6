"""Five-stage pipeline that turns raw documents into a training batch plan.

Each stage consumes the output of the previous one. Its result is written to Parquet and read
back, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.corpus import read_table
from tillwise.llm.decontamination import decontaminate
from tillwise.llm.language import filter_by_language, train_language_model
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.packing import pack_batches
from tillwise.llm.pii import pseudonymise
from tillwise.llm.tokens import count_tokens
from tillwise.sources.scratch import create_scratch_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the ``lang`` column."""
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text overlaps with the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` if present."""
    return pseudonymise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens in the final texts and assign each sequence a bucket, batch and slot."""
    return pack_batches(count_tokens(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the batch plan.

    Each stage writes to a new directory, ``<output_dir>/<stage>``; the plan refers to the texts
    in the 'pii' output. Without ``output_dir``, outputs last only until the application exits.
    The first stage drops null and empty texts, and the second drops duplicate rows. Extra
    columns are passed through, and an empty table produces an empty plan.
    """
    base_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
