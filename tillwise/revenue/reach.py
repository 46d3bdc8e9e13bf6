"""Approximate distinct buyer and order counts by category and month, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.orders import with_category
from tillwise.cleaning.shop import Shop, dated
from tillwise.functions.dates import month_label, utc_month
from tillwise.operators.joins import lookup_join

# HyperLogLog sketches of 2**14 buckets: 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14
# Labels for the grouping sets of the (category, month) cube, indexed by Spark's grouping_id.
GRAINS = ["category_month", "category", "month", "all"]


def distinct_reach(lines: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct buyers and orders at all four grains.

    HyperLogLog sketches are built once per category and month, then merged for the rollups, so
    a buyer in several categories is counted once and raw ids are never shuffled.
    """
    sketches = lines.groupBy("category", utc_month("order_date").alias("month")).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
    )
    return (
        sketches.withColumn("order_month", month_label(F.col("month")))
        .cube("category", "order_month")
        .agg(
            F.lit(GRAINS)[F.grouping_id().cast("int")].alias("grain"),
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
        )
        .select(
            "grain",
            "category",
            "order_month",
            "line_count",
            "buyer_estimate",
            "order_estimate",
        )
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders from the raw lines of sold orders that have a date."""
    shop = Shop(spark, data_dir)
    items = shop.raw["order_items"]
    lines = with_category(items, shop.raw["products"]).where(F.isnotnull("category"))
    orders = dated(shop.sold_orders)
    return distinct_reach(
        lookup_join(lines, orders, "order_id", ["order_item_id"], census=items)
    )
