"""Streaming results must match a single pass despite late data, micro-batching and restarts."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    write_shop,
)
from tillwise.sources.store import Store
from tillwise.streaming import order_lines, reviews, sessions

TABLES = generate_edge_case_tables()
ONE_FILE_PER_BATCH = 1
BOTH_STREAMS = "web_sessions shop_orders"


def write_shop_with_first_third(data_dir, *table_names: str) -> str:
    return write_shop(
        data_dir, **{**TABLES, **{name: TABLES[name][::3] for name in table_names}}
    )


def append_remaining_files(data_dir, *table_names: str) -> None:
    for name in table_names:
        add_file(data_dir, name, TABLES[name][1::3])
        add_file(data_dir, name, TABLES[name][2::3])


def test_deduplicates_across_restarts(spark, tmp_path):
    data_dir = write_shop_with_first_third(tmp_path / "in", "order_items")
    args = spark, data_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    order_lines.stream_dedup_order_items(*args)
    append_remaining_files(data_dir, "order_items")
    actual = collect_rows(order_lines.stream_dedup_order_items(*args))

    expected = fetch_sql_rows("distinct_lines", data_dir)
    assert_same_rows([row[1:] for row in actual], [row[1:] for row in expected])
    assert set(actual) <= set(fetch_sql_rows("finite_items", data_dir))


def test_every_review_is_either_accepted_or_quarantined_once(spark, tmp_path):
    data_dir = write_shop_with_first_third(tmp_path / "in", "reviews")
    output_dir = str(tmp_path / "out")
    reviews.stream_review_ratings(spark, data_dir, output_dir)
    append_remaining_files(data_dir, "reviews")
    reviews.stream_review_ratings(spark, data_dir, output_dir)

    accepted_df = spark.read.parquet(f"{output_dir}/accepted_reviews")
    assert_matches_sql(accepted_df, "clean_reviews", data_dir)
    rejected_rows = [row for row in TABLES["reviews"] if row[3] not in range(1, 7)]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantined_reviews"), rejected_rows
    )


def test_late_order_line_updates_only_affected_alert(spark, tmp_path):
    data_dir = write_shop(
        tmp_path / "in",
        products=[(1,), (2,)],
        supplier_catalog=[(sku, "Kettle", "Home", 9.0, 4.0, 5) for sku in (1, 2)],
        shop_orders=[
            (day, 7, f"2024-03-0{day} 10:00:00", "completed") for day in (1, 9)
        ],
        order_items=[(1, 9, 1, 6), (2, 9, 2, 6)],
    )
    output_dir = str(tmp_path / "out")
    order_lines.stream_stock_alerts(spark, data_dir, output_dir)
    add_file(data_dir, "order_items", [(3, 1, 1, 8), (4, 9, 2, 6)])
    alerts = order_lines.stream_stock_alerts(spark, data_dir, output_dir)

    assert_same_rows(
        alerts, [(1, 5, 14, date(2024, 3, 1)), (2, 5, 6, date(2024, 3, 9))]
    )
    latest_version = Store(spark, output_dir).commit("stock_alerts").versions[-1]
    assert (
        spark.read.parquet(f"{output_dir}/stock_alerts/{latest_version}").count() == 1
    )


def test_session_conversion_handles_skew_from_bot_traffic(
    spark, without_broadcasts, tmp_path
):
    times = [f"2024-05-05 10:{n * n % 60:02d}:00" for n in range(300)]
    web_sessions = TABLES["web_sessions"] + [
        (10**6 + n, 5, time) for n, time in enumerate(times)
    ]
    orders = TABLES["shop_orders"] + [
        (10**6 + n, 5, times[n], "returned") for n in (2, 4, 8)
    ]
    data_dir = write_shop(tmp_path, web_sessions=web_sessions, shop_orders=orders)
    actual = sessions.stream_session_conversion(spark, data_dir)
    assert_matches_sql(actual, "stream_session_conversion", data_dir)
