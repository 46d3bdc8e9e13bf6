"""Compare the optimised co-purchase jobs with dense matrix reference computations."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_rows, table, write_shop
from tillwise.recommend.similarity import approx_similar_products

# Entry limits per task and per matrix strip. The low limits force row overflow and list truncation.
ROOMY, CRAMPED = (10**6, 10**4), (30, 25)


def generate_quantity_matrix(
    seed: int, num_heavy_buyers: int, heavy_quantities: list[int]
) -> np.ndarray:
    """Generate a customer-product matrix with a best seller and catalog-wide heavy buyers."""
    rng = np.random.default_rng(seed)
    quantities = rng.choice([0, 1, 2, 5], size=(90, 70), p=[0.94, 0.04, 0.015, 0.005])
    quantities[:, 55:] = 0
    quantities[::2, 3] = 1
    quantities[:num_heavy_buyers] = rng.choice(
        heavy_quantities, size=(num_heavy_buyers, 70)
    )
    return quantities


@pytest.fixture(
    scope="module",
    params=[
        (0, [1]),
        (1, [1]),
        (1, [1, 2, 40]),
        (1, [10**5, 10**5 + 1]),
        (5, [0, 1, 1, 3]),
    ],
    ids=["no giant", "all tied", "one giant", "tied after rounding", "five giants"],
)
def quantities(request) -> np.ndarray:
    return generate_quantity_matrix(1, *request.param)


def make_purchase_history(spark, quantities):
    rows = [(int(c), int(p), int(quantities[c, p])) for c, p in np.argwhere(quantities)]
    return table(spark, rows, "customer_id bigint, product_id bigint, quantity bigint")


def cosines(quantities) -> np.ndarray:
    """Compute product cosine similarities as decimals; doubles can cross a rounding boundary."""
    dot_products = (quantities.T @ quantities).astype(object)
    norms = np.array(
        [Decimal(max(norm_sq, 1)).sqrt() for norm_sq in dot_products.diagonal()]
    )
    similarities = dot_products / np.outer(norms, norms)
    np.fill_diagonal(similarities, 0)
    return similarities


def get_top_k_scores(scores: np.ndarray, k: int) -> list[tuple]:
    """Return (row, rank, column, score) for the ``k`` highest positive scores in each row."""
    return [
        (row, rank, -neg_column, float(values[-neg_column]))
        for row, values in enumerate(scores)
        for rank, (_, neg_column) in enumerate(
            sorted(
                (-round(value, 9), -c) for c, value in enumerate(values) if value > 0
            )[:k],
            1,
        )
    ]


def test_approximate_neighbours_find_bundles_despite_long_tail_noise(spark, tmp_path):
    rng = np.random.default_rng(2)
    purchases = np.zeros((240, 2000))
    for customer, basket in enumerate(purchases):
        basket[customer % 20 * 40 :][:40] = basket[
            800 + rng.choice(1200, 40, replace=False)
        ] = 1
    data_dir = write_shop(
        tmp_path,
        shop_customers=[(n,) for n in range(240)],
        products=[(n,) for n in range(2000)],
        shop_orders=[(n, n, None, "completed") for n in range(240)],
        order_items=[
            (n, *cell, 1) for n, cell in enumerate(np.argwhere(purchases).tolist())
        ],
    )
    unit_vectors = purchases / np.sqrt(np.maximum(purchases.sum(axis=0), 1))
    exact_top_k_sum = np.sort(unit_vectors.T @ unit_vectors * (1 - np.eye(2000)))[
        :, -10:
    ].sum()
    neighbours = collect_rows(approx_similar_products(spark, data_dir))
    assert sum(row.similarity for row in neighbours) >= 0.9 * exact_top_k_sum
