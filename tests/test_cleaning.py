"""Tests for cleaning rules on hand-verified rows. All names and addresses are fictional."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_same_rows, collect_rows, write_shop
from tillwise.cleaning.customers import clean_customers
from tillwise.cleaning.legacy import dedup_legacy_customers
from tillwise.cleaning.orders import clean_order_items
from tillwise.cleaning.products import clean_products
from tillwise.cleaning.reviews import clean_reviews
from tillwise.cleaning.shop import build_sales_fact
from tillwise.quality.integrity import constraint_violations
from tillwise.sources.store import Store

# The price quartiles are 20 and 40, so the upper IQR fence is 70.
PRODUCTS = [
    (product_id, " Kettle", "Home\xa0", None, price, 4.0)
    for product_id, price in enumerate([10.0, 20.0, 30.0, 40.0, 900.0, None], start=1)
]
LEGACY_ROWS = [
    (1, "ana o'brel", " ANA@x.example", None, "Undated", "bronze"),
    (2, "ANA O'BREL-VEK ", "ana@x.example", "03/04/2021", None, None),
    (3, "Ana Later", "ana@x.example\t", "5-mar-2021", " port-on-sea", "gold "),
    (4, "Elo Contesta", "elo@x.example", "2021-01-01", "Aford", "gold"),
    (5, None, "jo@x.example", "2021-01-01", "Aford", "gold"),
    (6,),
]


def test_legacy_dedup_keeps_earliest_non_null_value_per_field(spark, tmp_path):
    deduplicated_df = dedup_legacy_customers(
        spark, write_shop(tmp_path, legacy_customers=LEGACY_ROWS)
    )
    assert collect_rows(deduplicated_df) == [
        ("ana@x.example", "Ana O'Brel-Vek", "Port-On-Sea", "GOLD", date(2021, 3, 4), 3)
    ]


def test_clean_customers_adds_segment_and_imputes_missing_values(spark, tmp_path):
    accounts = [
        (1, " ana dor", "Ana@X.example ", "2021-03-04", " ", "Orv", 30, "f"),
        (2, None, "elo@x.example", "2021-02-30", None, None, 41),
        (3,),
    ]
    data_dir = write_shop(
        tmp_path, shop_customers=accounts, legacy_customers=LEGACY_ROWS
    )
    assert sorted(collect_rows(clean_customers(spark, data_dir))) == [
        (1, "Ana Dor", "ana@x.example", date(2021, 3, 4), "", "Orv", 30, "F", "GOLD"),
        (
            2,
            None,
            "elo@x.example",
            None,
            "Unknown",
            None,
            41,
            "Not Specified",
            "STANDARD",
        ),
        (3, None, None, None, "Unknown", None, 35, "Not Specified", "STANDARD"),
    ]


def test_clean_products_caps_prices_and_imputes_stock(spark, tmp_path):
    stock = [(1, 9), (1, 2), (2, None), (99, 20), (None, 50)]
    catalog = [(sku, "Kettle", "Home", 9.0, 4.0, units) for sku, units in stock]
    data_dir = write_shop(tmp_path, products=PRODUCTS, supplier_catalog=catalog)
    products_df = clean_products(spark, data_dir)
    assert_same_rows(
        products_df.select("product_id", "unit_price", "in_stock_units"),
        [
            (1, 10.0, 2),
            (2, 20.0, 14),
            (3, 30.0, 14),
            (4, 40.0, 14),
            (5, 70.0, 14),
            (6, None, 14),
        ],
    )


@pytest.mark.parametrize("typo", [1e14, 1.7e308])
def test_extreme_prices_are_capped_and_flagged(spark, tmp_path, typo):
    data_dir = write_shop(
        tmp_path, products=[*PRODUCTS[:4], (5, "Pan", "Home", None, typo, 4.0)]
    )
    prices = sorted(
        row.unit_price for row in collect_rows(clean_products(spark, data_dir))
    )
    assert prices == [10, 20, 30, 40, 70]
    assert collect_rows(constraint_violations(spark, data_dir)) == [
        ("price_markup", 5, typo, None)
    ]


def test_order_items_are_deduplicated_before_price_capping(spark, tmp_path):
    lines = [(5, 900.0), (5, 900.0), (5, 880.0), (1, 10.5), (6, 900.0), (1, None)] + [
        (99, 1.0)
    ] * 2
    items = [
        (n, 1, product_id, 1, price)
        for n, (product_id, price) in enumerate(lines, start=1)
    ]
    data_dir = write_shop(tmp_path / "in", products=PRODUCTS, order_items=items)
    cleaned_df = clean_order_items(spark, data_dir, str(tmp_path / "out"))

    prices_df = cleaned_df.select("order_item_id", "unit_price")
    assert_same_rows(
        prices_df, [(1, 70.0), (3, 70.0), (4, 10.0), (5, 900.0), (6, None)]
    )
    report_df = Store(spark, str(tmp_path / "out")).read("order_item_cleaning_report")
    assert report_df.first().asDict() == {
        "rows_before": 8,
        "duplicates_removed": 2,
        "unknown_product_items": 1,
        "rows_after": 5,
    }


def test_rating_of_six_is_capped_and_other_invalid_ratings_are_dropped(spark, tmp_path):
    reviews = [(n, 1, 1, rating) for n, rating in enumerate([-1, 0, 1, 5, 6, 7, None])]
    data_dir = write_shop(tmp_path / "in", reviews=reviews)
    output_dir = str(tmp_path / "out")
    cleaned_df = clean_reviews(spark, data_dir, output_dir).select(
        "review_id", "rating", "review_text"
    )
    assert_same_rows(cleaned_df, [(2, 1, ""), (3, 5, ""), (4, 5, "")])
    assert collect_rows(Store(spark, output_dir).read("review_cleaning_report")) == [
        (7, 5, 1)
    ]


def test_returns_reverse_revenue_and_cost(spark, tmp_path):
    statuses = ["completed", "returned", "cancelled", "Completed"]
    data_dir = write_shop(
        tmp_path,
        products=PRODUCTS,
        shop_orders=[(n, 7, "unknown", status) for n, status in enumerate(statuses)],
        order_items=[(n, n, 5, -1 if n else 3, 900.0, 0.15) for n in range(5)],
    )
    sales_df = build_sales_fact(spark, data_dir).select(
        "order_id", "net_revenue", "cogs", "profit"
    )
    assert sorted(collect_rows(sales_df)) == [
        (0, 178.5, 12.0, 166.5),
        (1, -59.5, -4.0, -55.5),
    ]
