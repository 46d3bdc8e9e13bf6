"""Tests that incrementally updated tables match a full refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import add_file, assert_matches_sql, collect_rows, write_shop
from tillwise.incremental import legacy, revenue, stock
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

TABLES = generate_edge_case_tables()


def make_earlier_inbox() -> dict:
    """Return a snapshot of the inbox before its last six files were ingested."""
    lines = [
        line for line in TABLES["inbox_lines"] if int(line[2].removesuffix(".csv")) < 8
    ]
    return {"inbox_lines": lines}


def test_catalog_upsert_is_order_independent_and_idempotent(spark, awkward_shop):
    sources = Sources(spark, awkward_shop)
    table = stock.StockTable(Store(spark))
    updates_df = stock.extract_stock_updates(sources["inbox_lines"])
    table.start(sources["supplier_catalog"])
    for day in (3, 1, 2, 1):
        table.merge(updates_df.where(F.dayofmonth("delivered_on") == day))
    assert_matches_sql(table.read(), "upsert_catalog_deliveries", awkward_shop)


def test_legacy_export_is_not_required_after_initial_load(
    spark, tmp_path, awkward_shop
):
    output_dir = str(tmp_path / "out")
    export_only_dir = write_shop(
        tmp_path / "a", legacy_customers=TABLES["legacy_customers"]
    )
    inbox_only_dir = write_shop(tmp_path / "b", inbox_lines=TABLES["inbox_lines"])
    legacy.merge_legacy_deliveries(spark, export_only_dir, output_dir)
    merged_df = legacy.merge_legacy_deliveries(
        spark, inbox_only_dir, output_dir, batches=1
    )
    assert_matches_sql(merged_df, "merge_legacy_deliveries", awkward_shop)


def test_merging_partially_ingested_files_loses_no_lines(spark, tmp_path, awkward_shop):
    ingested_lines = [line for line in TABLES["inbox_lines"] if line[4] in (1, 2, 4)]
    data_dir = write_shop(tmp_path / "in", **{**TABLES, "inbox_lines": ingested_lines})
    legacy.merge_legacy_deliveries(spark, data_dir, str(tmp_path / "out"), batches=1)
    merged_df = legacy.merge_legacy_deliveries(
        spark, awkward_shop, str(tmp_path / "out"), batches=1
    )
    assert_matches_sql(merged_df, "merge_legacy_deliveries", awkward_shop)


def test_late_arriving_order_rewrites_only_affected_month(spark, tmp_path):
    data_dir = write_shop(
        tmp_path / "in",
        products=[(1, "Kettle", "Home", "Kettles", 10.0, 4.0)],
        shop_orders=[
            (month, 7, f"2024-0{month}-05 10:00:00", "completed") for month in (1, 2)
        ],
        order_items=[(order_id, order_id, 1, 1, 10.0, 0.1) for order_id in (1, 2, 3)],
    )
    output_dir = str(tmp_path / "out")
    revenue.incremental_monthly_revenue(spark, data_dir, output_dir, batches=1)
    add_file(data_dir, "shop_orders", [(3, 7, "2024-01-31 23:59:59", "returned")])
    revenue_df = revenue.incremental_monthly_revenue(spark, data_dir, output_dir)

    january = ("2024-01", "Home", 2, 2, 18.0)
    february = ("2024-02", "Home", 1, 1, 9.0)
    assert sorted(collect_rows(revenue_df)) == [january, february]
    latest_version = Store(spark, output_dir).commit(revenue.TABLE).versions[-1]
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/{revenue.TABLE}/{latest_version}")
    ) == [january]
