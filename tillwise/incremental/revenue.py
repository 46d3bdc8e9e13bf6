"""Incrementally update monthly revenue per category from batches of new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.orders import distinct_lines
from tillwise.cleaning.shop import Shop, dated
from tillwise.functions.dates import month_label, utc_month
from tillwise.functions.money import cast_decimals_to_double, total
from tillwise.incremental.backlog import DEFAULT_BATCHES, split_id_ranges
from tillwise.sources.store import Store

TABLE = "monthly_category_revenue"
GROUP_KEYS = ["order_month", "category"]
METRIC_COLUMNS = ["order_count", "line_count", "net_revenue"]


class MonthlyRevenueTable:
    """Order count, line count and exact revenue per month and category, up to a high-water mark.

    An order never spans batches, so all three metrics are additive. The high-water mark (the
    highest order id applied) is committed atomically with the rows, keeping them consistent.
    """

    def __init__(self, store: Store):
        self.store = store

    def unapplied(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``order_id`` is above the high-water mark."""
        high_water_mark = self.store.note(TABLE).get("applied_through")
        return (
            df
            if high_water_mark is None
            else df.where(F.col("order_id") > high_water_mark)
        )

    def apply(self, sales: DataFrame, max_order_id: int) -> None:
        """Add unapplied sales up to and including ``max_order_id``, upserting only affected rows."""
        high_water_mark = self.store.note(TABLE).get("applied_through")
        if high_water_mark is not None and max_order_id <= high_water_mark:
            return
        # Spark pushes this id range predicate down through the cleaning steps into both scans.
        updates = aggregate_monthly_revenue(
            self.unapplied(sales).where(F.col("order_id") <= max_order_id)
        )
        if high_water_mark is not None:
            updates = (
                updates.withColumn("touched", F.lit(True))
                .unionByName(self.store.read(TABLE), allowMissingColumns=True)
                .groupBy(*GROUP_KEYS)
                .agg(
                    F.bool_or("touched").alias("touched"),
                    *[F.sum(c).alias(c) for c in METRIC_COLUMNS],
                )
                .where("touched")
                .drop("touched")
            )
        self.store.upsert(TABLE, updates, GROUP_KEYS, {"applied_through": max_order_id})


def aggregate_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate order count, line count and net revenue by month and category."""
    return (
        dated(sales)
        .groupBy(utc_month("order_date").alias("month"), "category")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            total("net_revenue").alias("net_revenue"),
        )
        .select(
            month_label(F.col("month")).alias("order_month"),
            "category",
            *METRIC_COLUMNS,
        )
    )


def incremental_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply new orders to the stored monthly revenue table and return it.

    Orders are processed in ascending id order. A late-arriving order updates only its own
    month; other months are unchanged.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    table = MonthlyRevenueTable(store)
    pending_lines = table.unapplied(shop.raw["order_items"])
    sales = shop.sales_of(distinct_lines(pending_lines), census=pending_lines)
    for _, end_id in split_id_ranges(table.unapplied(shop.orders), "order_id", batches):
        table.apply(sales, end_id)
    return cast_decimals_to_double(
        store.read_or_create(TABLE, aggregate_monthly_revenue(sales).schema, GROUP_KEYS)
    )
