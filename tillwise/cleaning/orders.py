"""Clean orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.products import PriceFence, cap_price, normalise_products
from tillwise.functions.dates import parse_timestamp
from tillwise.functions.money import total
from tillwise.functions.text import strip
from tillwise.operators.joins import (
    find_hot_keys,
    is_skewed,
    lookup_join,
    repartition_by_size,
)
from tillwise.operators.reshape import side_by_side
from tillwise.sources.tables import Sources

# Order statuses that count as a sale.
SOLD_STATUSES = ("completed", "returned")
# Order lines that match on all of these columns are duplicates.
LINE_DEDUP_KEYS = ("order_id", "product_id", "quantity", "unit_price", "discount")


def is_sold() -> Column:
    """Return whether an order counts as a sale. The status must match exactly."""
    return F.col("status").isin(*SOLD_STATUSES)


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Parse ``order_date`` as a timestamp; invalid values become null."""
    return orders.withColumn("order_date", parse_timestamp("order_date"))


def group_duplicate_lines(items: DataFrame) -> GroupedData:
    """Group order lines by their deduplication keys.

    Unless ``order_id`` is skewed, repartition by that column alone. This still co-locates
    duplicates and avoids another shuffle in downstream joins and aggregations by order.
    """
    # The lines are later joined to products, so detect hot keys for both columns in one scan.
    find_hot_keys(items, ["order_id"], ["product_id"])
    partitioned = (
        items
        if is_skewed(items, "order_id")
        else repartition_by_size(items, "order_id")
    )
    return partitioned.groupBy(*LINE_DEDUP_KEYS)


def distinct_lines(items: DataFrame) -> DataFrame:
    """Deduplicate order lines, keeping the lowest ``order_item_id`` in each group."""
    min_item_id = F.min("order_item_id").alias("order_item_id")
    return group_duplicate_lines(items).agg(min_item_id).select(*items.columns)


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the trimmed product category to raw order lines, dropping unknown products."""
    categories = products.select("product_id", strip("category").alias("category"))
    return lookup_join(items, categories, "product_id", ["order_item_id"])


def cap_line_prices(
    lines: DataFrame, products: DataFrame, hot_key_source: DataFrame | None = None
) -> DataFrame:
    """Cap line prices at the list price and add category and cost, dropping unknown products."""
    product_lookup = products.select(
        "product_id", F.col("unit_price").alias("list_price"), "category", "cost"
    )
    return (
        lookup_join(
            lines, product_lookup, "product_id", LINE_DEDUP_KEYS, census=hot_key_source
        )
        .withColumn("unit_price", cap_price("unit_price", F.col("list_price")))
        .select(*lines.columns, "category", "cost")
    )


def dedup_and_cap_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate raw order lines and cap them at the already capped prices in ``products``."""
    return cap_line_prices(distinct_lines(items), products, items).select(
        *items.columns
    )


def build_line_cleaning_report(
    items: DataFrame, products: DataFrame, cleaned: DataFrame
) -> DataFrame:
    """Build a one-row report of line counts before and after cleaning, and per drop reason.

    Only lines with unknown products are deduplicated again; the duplicate count is derived by
    subtraction.
    """
    product_ids = products.select("product_id")
    unmatched_items = lookup_join(
        items, product_ids, "product_id", ["order_item_id"], "left_anti"
    )
    metric_dfs = {
        "rows_before": items,
        "unknown_product_items": unmatched_items.select(*LINE_DEDUP_KEYS).distinct(),
        "rows_after": cleaned,
    }
    rows_before, unmatched_count, rows_after = map(F.col, metric_dfs)
    counts = side_by_side(
        *[df.agg(F.count("*").alias(name)) for name, df in metric_dfs.items()]
    )
    duplicate_count = (rows_before - unmatched_count - rows_after).alias(
        "duplicates_removed"
    )
    return counts.select(rows_before, duplicate_count, unmatched_count, rows_after)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all orders with ``order_date`` parsed as a UTC timestamp."""
    sources = Sources(spark, data_dir)
    store = sources.stamping_store(output_dir, "shop_orders")
    return store.replace("clean_orders", parse_order_dates(sources["shop_orders"]))


def clean_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate order lines, drop unknown products, cap prices and write the result.

    Duplicates from write retries are removed before prices are capped. Row counts before and
    after cleaning are written to ``order_item_cleaning_report``.
    """
    sources = Sources(spark, data_dir)
    store = sources.stamping_store(output_dir, "order_items", "products")
    items = sources["order_items"]
    products = sources["products"]
    capped_products = normalise_products(products, PriceFence.of(products))
    cleaned = store.replace(
        "clean_order_items", dedup_and_cap_lines(items, capped_products)
    )
    store.replace(
        "order_item_cleaning_report",
        build_line_cleaning_report(items, products, cleaned),
    )
    return cleaned


def order_item_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts for a dry run of :func:`clean_order_items`.

    ``rows_before`` is the sum of the duplicates, the distinct lines with unknown products and
    ``rows_after``.
    """
    sources = Sources(spark, data_dir)
    known_products = sources["products"].select(
        "product_id", F.lit(True).alias("is_known")
    )
    return (
        group_duplicate_lines(sources["order_items"])
        .count()
        .groupBy("product_id")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("lines"))
        .join(known_products, "product_id", "left")
        .agg(
            total("rows").alias("rows_before"),
            total(F.col("rows") - F.col("lines")).alias("duplicates_removed"),
            total(F.when(F.isnull("is_known"), F.col("lines"))).alias(
                "unknown_product_items"
            ),
            total(F.when(F.col("is_known"), F.col("lines"))).alias("rows_after"),
        )
    )
