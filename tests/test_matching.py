"""Tests for candidate pair generation and comparison within blocks. All people are synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, table
from tillwise.learning import matching
from tillwise.learning.logistic import LogisticModel

PERSON_SCHEMA = "name string, city string, signup_date date"


def test_non_matches_sharing_date_and_first_name_become_one_weighted_example(spark):
    rng, day = random.Random(0), date(2022, 1, 1)
    names = ["ann " + "".join(rng.choices("aeioudklmnrs", k=14)) for _ in range(60)]
    people = [(n, name, "oslo", day, f"p{n}@x.example") for n, name in enumerate(names)]
    customers_df = table(
        spark, people, f"customer_id long, {PERSON_SCHEMA}, email string"
    )
    emails_df = customers_df.select("customer_id", "email")
    legacy_rows = [(*person[:4], None) for person in people]
    legacy_rows += [
        (60, names[0] + " call back" * 20, "oslo", day, None),
        legacy_rows[1],
    ]
    legacy_df = table(spark, legacy_rows, f"row_id long, {PERSON_SCHEMA}, email string")
    legacy_df = matching._assign_split_roles(legacy_df, emails_df)
    examples = collect_rows(
        matching.build_pair_features(legacy_df, customers_df.drop("email"), emails_df)
    )
    assert sum(example.repeats for example in examples) == 62 * 60
    assert sum(example.row_id < 60 for example in examples) == 2 * 60
    assert [example[:2] for example in examples if example.name_extended] == [(60, 0)]


def test_join_fallback_for_large_blocks_yields_same_candidates(spark, monkeypatch):
    rng = random.Random(1)
    names = [
        "ann lee",
        "lee ann",
        "ann lea",
        "ann van lee",
        "ann",
        "jo lee",
        "4",
        "ab " * 50,
        None,
    ]
    choices = (
        names,
        ["oslo", "rome", None],
        [None, *[date(2022, 1, n) for n in range(1, 7)]],
    )
    people = [(n, *map(rng.choice, choices)) for n in range(300)]
    customers_df = table(spark, people[:200], f"customer_id long, {PERSON_SCHEMA}")
    legacy_rows = [(*person, rng.choice(["link", "train"])) for person in people[200:]]
    legacy_df = table(spark, legacy_rows, f"row_id long, {PERSON_SCHEMA}, role string")
    in_task_pairs = collect_rows(
        matching.generate_candidate_pairs(legacy_df, customers_df)
    )
    monkeypatch.setattr(matching, "CROWD", 0)
    assert len(in_task_pairs) > 500
    assert_same_rows(
        matching.generate_candidate_pairs(legacy_df, customers_df), in_task_pairs
    )


def test_weighted_and_repeated_examples_fit_same_model(spark):
    rng = random.Random(2)
    rows = [(n % 7 * 1.0, n % 7 + rng.gauss(0, 2) > 3, 1 + n % 3) for n in range(200)]
    weighted_df = table(spark, rows, "x double, y boolean, n int")
    repeated_df = weighted_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n")))
    actual = LogisticModel.fit(weighted_df, ["x"], "y", repeats="n")
    expected = LogisticModel.fit(repeated_df, ["x"], "y")
    assert actual.intercept == pytest.approx(expected.intercept, rel=1e-4)
    assert actual.weights == pytest.approx(expected.weights, rel=1e-4)
    assert actual.spreads == pytest.approx(expected.spreads)
