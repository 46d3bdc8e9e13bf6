"""Tests for the ML models: holdout accuracy, edge cases and temporal data leakage.

All people and review texts are fictional.
"""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    get_supplied_data_dir,
    write_shop,
)
from tillwise.learning.churn import churn_prediction
from tillwise.learning.clusters import customer_behaviour_clusters
from tillwise.learning.matching import (
    generate_candidate_pairs,
    learned_customer_matching,
)
from tillwise.learning.returns import return_risk_prediction
from tillwise.learning.sentiment import review_sentiment
from tillwise.sources.store import Store

MID_YEAR = datetime(2024, 7, 1)
LAST_QUARTER = datetime(2024, 10, 1)


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def write_shop_with_altered_future(data_dir, cutoff: datetime) -> str:
    """Write edge-case data, altering orders, quantities, ratings and sessions from ``cutoff`` on."""
    tables = generate_edge_case_tables()
    cutoff_date = str(cutoff.date())

    def is_future(timestamp: str | None) -> bool:
        return timestamp is not None and timestamp >= cutoff_date

    future_order_ids = {
        order_id
        for order_id, _, timestamp, *_ in tables["shop_orders"]
        if is_future(timestamp)
    }
    tables["order_items"] = [
        (
            item_id,
            order_id,
            product_id,
            -quantity if quantity and order_id in future_order_ids else quantity,
            *rest,
        )
        for item_id, order_id, product_id, quantity, *rest in tables["order_items"]
    ]
    tables["reviews"] = [
        (*keys, 1 if is_future(review_date) else rating, review_date, text)
        for *keys, rating, review_date, text in tables["reviews"]
    ]
    tables["web_sessions"] = [
        session for session in tables["web_sessions"] if not is_future(session[2])
    ]
    tables["shop_orders"] += [
        (2**61 + n, customer_id, f"{cutoff_date} 08:00:00", "returned")
        for n, (customer_id, *_) in enumerate(tables["shop_customers"])
    ]
    return write_shop(data_dir, **tables)


@pytest.mark.parametrize(
    ("job", "start", "outcome"),
    [
        (churn_prediction, MID_YEAR, "churned"),
        (review_sentiment, MID_YEAR, "is_positive"),
        (return_risk_prediction, MID_YEAR, "is_return"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, awkward_shop, job, start, outcome
):
    original_df = job(spark, awkward_shop)
    altered_df = job(spark, write_shop_with_altered_future(tmp_path, start))
    prediction_columns = [column for column in original_df.columns if column != outcome]
    assert_same_rows(
        altered_df.select(*prediction_columns), original_df.select(*prediction_columns)
    )
    assert collect_rows(original_df) and all(
        0 <= row[-1] <= 1 for row in collect_rows(original_df)
    )
    if outcome:
        assert Counter(collect_rows(altered_df.select(outcome))) != Counter(
            collect_rows(original_df.select(outcome))
        )


def test_churn_model_matches_or_beats_recency_baseline(spark, tmp_path):
    data_dir = get_supplied_data_dir("sf0.01")
    rows = collect_rows(churn_prediction(spark, data_dir, str(tmp_path)))
    offsets_by_customer = {
        row.customer_id: [] for row in fetch_sql_rows("normalised_accounts", data_dir)
    }
    for _, customer_id, timestamp in fetch_sql_rows("sold_orders", data_dir):
        if timestamp and customer_id in offsets_by_customer:
            offsets_by_customer[customer_id].append((timestamp - MID_YEAR).days)
    expected = [
        (
            customer_id,
            len(past_offsets),
            -max(past_offsets),
            not any(0 <= day < 184 for day in day_offsets),
        )
        for customer_id, day_offsets in offsets_by_customer.items()
        if (past_offsets := [day for day in day_offsets if day < 0])
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    _, _, recency, churned, probabilities = zip(*rows)
    assert roc_auc(churned, probabilities) >= roc_auc(churned, recency)
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.1)
    store = Store(spark, str(tmp_path))
    reported_auc = store.read("churn_model_quality").first().roc_auc
    assert reported_auc == pytest.approx(roc_auc(churned, probabilities), abs=1e-3)
    assert store.read("churn_model_features").count() == 11


def test_sentiment_meets_auc_threshold_on_supplied_reviews(spark):
    rows = collect_rows(review_sentiment(spark, get_supplied_data_dir("sf0.01")))
    _, labels, probabilities = zip(
        *[row for row in rows if row.is_positive is not None]
    )
    assert roc_auc(labels, probabilities) >= 0.8


def test_sentiment_handles_negation_case_and_long_texts(spark, tmp_path):
    train_examples = [
        (5, "good"),
        (6, "not bad"),
        (4, "ÉPATANT 👍"),
        (1, "bad"),
        (2, "not good"),
        (1, "👎"),
    ]
    holdout_texts = [
        "not bad",
        "not good",
        "épatant",
        "ÉPATANT",
        "so " * 9000 + "👎",
        "?",
        " \n",
        None,
    ]
    reviews = [(rating, "2024-06-30", text) for rating, text in train_examples * 60]
    reviews += [(3, "2024-07-01", text) for text in holdout_texts]
    rows = [(n - 360, 1, 1, *review) for n, review in enumerate(reviews)]
    scored = sorted(
        collect_rows(review_sentiment(spark, write_shop(tmp_path, reviews=rows)))
    )

    assert [row[:2] for row in scored] == [(n, None) for n in range(6)]
    probabilities = [row.positive_probability for row in scored]
    assert [probability > 0.5 for probability in probabilities[:5]] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert probabilities[2] == probabilities[3]


def to_feature_matrix(rows) -> np.ndarray:
    return np.array([(row.z_recency, row.z_frequency, row.z_monetary) for row in rows])


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clustering_cost_is_close_to_kmeans_baseline(spark):
    rows = collect_rows(
        customer_behaviour_clusters(spark, get_supplied_data_dir("sf0.01"))
    )
    points = to_feature_matrix(rows)
    labels = np.array([row.cluster_id - 1 for row in rows])
    distances = squared_distances(points, labels)
    assert set(labels) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98

    baseline_costs, rng = [], np.random.default_rng(0)
    for _ in range(10):
        baseline_distances = ((points[:, None] - rng.choice(points, 5)) ** 2).sum(
            axis=2
        )
        for _ in range(100):
            baseline_distances = squared_distances(
                points, baseline_distances.argmin(axis=1)
            )
        baseline_costs.append(baseline_distances.min(axis=1).sum())
    assert distances[np.arange(len(rows)), labels].sum() <= 1.1 * min(baseline_costs)


@pytest.mark.parametrize(
    "prices", [[5.0] * 3, [1.0, 1.01, 1.02, 1.03, 9e3], [*range(1, 7)]]
)
def test_cluster_count_equals_distinct_points_up_to_k(spark, tmp_path, prices):
    data_dir = write_shop(
        tmp_path,
        products=[(1,)],
        shop_customers=[(n,) for n in range(len(prices))],
        shop_orders=[
            (n, n, "2024-01-01 10:00:00", "completed") for n in range(len(prices))
        ],
        order_items=[(n, n, 1, 1, price, 0.0) for n, price in enumerate(prices)],
    )
    cluster_ids = {
        row.cluster_id for row in customer_behaviour_clusters(spark, data_dir).collect()
    }
    assert cluster_ids == set(range(1, min(len(set(prices)), 5) + 1))


def test_matching_tolerates_typos_and_mismatched_cities_or_dates(spark, tmp_path):
    rng = random.Random(1)

    def generate_person() -> tuple[str, str, str]:
        name = " ".join("".join(rng.choices("aeioudklmnrsé", k=6)) for _ in range(2))
        signup_date = date.fromordinal(738_000 + rng.randrange(900))
        return name, str(signup_date), f"City {rng.randrange(9)}"

    people = [generate_person() for _ in range(600)]
    people += [(name, *generate_person()[1:]) for name, _, _ in people[:200]]
    accounts = [
        (n, name, f"p{n}@x.example", *rest) for n, (name, *rest) in enumerate(people)
    ]
    legacy_rows = []
    for n, (name, signup_date, city) in enumerate(people):
        email = f"p{n}@x.example" if n % 5 else rng.choice([None, " ", "old@x.example"])
        noisy_variants = [
            (name[1:], signup_date, city),
            (name, generate_person()[1], city),
            (name, signup_date, "Elsewhere"),
        ]
        name, signup_date, city = rng.choice(
            [(name.upper(), signup_date, city), *noisy_variants]
        )
        legacy_rows.append((n, name, email, signup_date, city))
    legacy_rows += [
        (1000 + n, generate_person()[0], None, *generate_person()[1:])
        for n in range(50)
    ] + [(2000,)]

    data_dir = write_shop(
        tmp_path / "in", shop_customers=accounts, legacy_customers=legacy_rows
    )
    links = collect_rows(
        learned_customer_matching(spark, data_dir, str(tmp_path / "out"))
    )
    true_positives = sum(row_id == customer_id for row_id, customer_id, _ in links)
    assert all(row_id % 5 == 0 and row_id < 1000 for row_id, _, _ in links)
    assert (
        true_positives >= 0.95 * len(links) and true_positives >= 0.9 * len(people) / 5
    )
    metrics = Store(spark, str(tmp_path / "out")).read("matching_model_quality").first()
    assert min(metrics.precision, metrics.recall) >= 0.9
    assert metrics.held_out_strangers > 10


def test_matching_handles_duplicate_accounts_and_prefixed_names(spark, tmp_path):
    rng = random.Random(2)
    name_parts = [
        ["".join(rng.choices("aeioudklmnrs", k=6)) for _ in range(2)]
        for _ in range(400)
    ]
    attributes = [
        (str(date.fromordinal(738_000 + n)), f"City {n % 7}") for n in range(400)
    ]
    accounts = [
        (n, " ".join(name_parts[n]), f"p{n}@x.example", *attributes[n])
        for n in range(400)
    ]
    accounts += [(1000 + n, name, None, *rest) for n, name, _, *rest in accounts[:20]]
    legacy_rows = [
        (n, "call back for " * (n % 2) + name, email if n >= 40 else None, *rest)
        for n, name, email, *rest in accounts[:400]
    ]
    data_dir = write_shop(
        tmp_path, shop_customers=accounts, legacy_customers=legacy_rows
    )
    links_df = learned_customer_matching(spark, data_dir).select(
        "row_id", "customer_id"
    )
    assert_same_rows(links_df, [(n, n) for n in range(40)])


def test_candidate_pairs_include_best_match_regardless_of_id(spark):
    accounts = [(n, "ann lee", "oslo", date(2000 + n, 6, 1)) for n in range(1, 21)]
    accounts += [(21, "ann lee", "oslo", None), (22, "ann lee", None, date(1990, 1, 1))]
    accounts += [(23, "jon adams", "rome", date(2022, 1, 1))]
    accounts += [(24, "jon smith", "rome", date(2022, 1, 1))]
    legacy_rows = [
        (7, "ann lee", "oslo", date(2007, 6, 4)),
        (9, "ann lee", "oslo", date(2009, 5, 28)),
        (21, "ann lee", "oslo", date(2050, 1, 1)),
        (22, "ann lee", "bern", date(2015, 1, 1)),
        (24, "jon smiht", "rome", date(2022, 1, 1)),
    ]
    attribute_schema = "name string, city string, signup_date date"
    customers_df = spark.createDataFrame(
        accounts, f"customer_id long, {attribute_schema}"
    )
    legacy_df = spark.createDataFrame(
        legacy_rows, f"row_id long, {attribute_schema}"
    ).selectExpr("*", "'link' role")
    pairs = {
        (row_id, customer_id)
        for row_id, customer_id, _ in generate_candidate_pairs(
            legacy_df, customers_df
        ).collect()
    }
    assert {(row_id, row_id) for row_id, *_ in legacy_rows} <= pairs
    assert {customer_id for row_id, customer_id in pairs if row_id == 7} == {
        1,
        7,
        8,
        21,
        22,
    }
