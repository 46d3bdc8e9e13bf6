"""Cleaned shop views for downstream models, computed on demand or read from stored tables.

The two main views are sales and purchases. *Sales* are the deduplicated order lines of known
products in completed or returned orders, priced at no more than the capped list price.
*Purchases* are the sales with a positive quantity.
"""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.customers import build_customer_master
from tillwise.cleaning.orders import (
    LINE_DEDUP_KEYS,
    cap_line_prices,
    dedup_and_cap_lines,
    distinct_lines,
    is_sold,
    parse_order_dates,
)
from tillwise.cleaning.products import (
    PriceFence,
    normalise_products,
    with_imputed_stock,
)
from tillwise.cleaning.reviews import normalise_reviews
from tillwise.cleaning.sessions import parse_session_dates
from tillwise.functions.money import cast_decimals_to_double, line_revenue, gross_amount
from tillwise.functions.text import strip
from tillwise.operators.joins import lookup_join
from tillwise.session import concurrently
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources


class Shop:
    """Cleaned views of the raw sources, each built lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = Sources(spark, data_dir)
        self._fence: PriceFence | None = None
        self._fence_lock = Lock()

    @cached_property
    def customers(self) -> DataFrame:
        return build_customer_master(
            self.raw["shop_customers"], self.raw["legacy_customers"]
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Customer ids and countries, which cleaning does not modify."""
        return self.raw["shop_customers"].select("customer_id", "country")

    @property
    def fence(self) -> PriceFence:
        # Job steps access this concurrently; lock so that the quartiles are computed only once.
        with self._fence_lock:
            self._fence = self._fence or PriceFence.of(self.raw["products"])
        return self._fence

    @cached_property
    def product_ids(self) -> DataFrame:
        return self.raw["products"].select("product_id")

    @cached_property
    def price_list(self) -> DataFrame:
        """Cleaned products without stock levels, which avoids reading the supplier catalog."""
        return normalise_products(self.raw["products"], self.fence)

    @cached_property
    def products(self) -> DataFrame:
        return with_imputed_stock(self.price_list, self.raw["supplier_catalog"])

    @cached_property
    def stock(self) -> DataFrame:
        """Cleaned product ids, names and stock. Omits prices to avoid computing the price fence."""
        product_names = self.raw["products"].select(
            "product_id", strip("name").alias("name")
        )
        return with_imputed_stock(product_names, self.raw["supplier_catalog"])

    @cached_property
    def orders(self) -> DataFrame:
        return parse_order_dates(self.raw["shop_orders"])

    @cached_property
    def sold_orders(self) -> DataFrame:
        return self.orders.where(is_sold()).select(
            "order_id", "customer_id", "order_date"
        )

    @cached_property
    def order_items(self) -> DataFrame:
        return dedup_and_cap_lines(self.raw["order_items"], self.price_list)

    @cached_property
    def reviews(self) -> DataFrame:
        return normalise_reviews(self.raw["reviews"])

    @cached_property
    def sessions(self) -> DataFrame:
        return parse_session_dates(self.raw["web_sessions"])

    @cached_property
    def sales(self) -> DataFrame:
        # Hot key detection and the price fence are independent, so compute them concurrently.
        lines, _ = concurrently(
            self.spark, lambda: self._distinct_lines, lambda: self.price_list
        )
        return self.sales_of(lines)

    @cached_property
    def purchases(self) -> DataFrame:
        return self.purchases_of(self._distinct_lines)

    @cached_property
    def _distinct_lines(self) -> DataFrame:
        return distinct_lines(self.raw["order_items"])

    def sales_of(self, lines: DataFrame, census: DataFrame | None = None) -> DataFrame:
        """Build sales with exact amounts from deduplicated order lines (batch or streaming).

        ``census`` holds the underlying raw lines used for hot key detection. It defaults to all
        raw order lines.
        """
        census = self.raw["order_items"] if census is None else census
        revenue = line_revenue()
        cogs = gross_amount("cost")
        return cap_line_prices(
            self._sold(lines, census), self.price_list, census
        ).select(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "category",
            "quantity",
            "unit_price",
            "discount",
            revenue.alias("net_revenue"),
            cogs.alias("cogs"),
            (revenue - cogs).alias("profit"),
        )

    def purchases_of(
        self, lines: DataFrame, census: DataFrame | None = None
    ) -> DataFrame:
        """Build purchases from deduplicated order lines. Omits prices, so needs no price fence."""
        census = self.raw["order_items"] if census is None else census
        purchased = self._sold(lines.where(F.col("quantity") > 0), census)
        matched = lookup_join(
            purchased, self.product_ids, "product_id", LINE_DEDUP_KEYS, census=census
        )
        return matched.select(
            "order_id", "customer_id", "product_id", "order_date", "quantity"
        )

    def _sold(self, lines: DataFrame, census: DataFrame) -> DataFrame:
        return lookup_join(
            lines, self.sold_orders, "order_id", LINE_DEDUP_KEYS, census=census
        )


def _stored_table_property(table: str, *columns: str) -> cached_property:
    return cached_property(lambda shop: shop.store.read(table).select(*columns or "*"))


class StoredShop(Shop):
    """The :class:`Shop` views, read from the tables written by the cleaning job."""

    def __init__(self, data_dir: str, store: Store):
        super().__init__(store.spark, data_dir)
        self.store = store

    customers = _stored_table_property("clean_customers")
    accounts = _stored_table_property("clean_customers", "customer_id", "country")
    products = _stored_table_property("clean_products")
    price_list = _stored_table_property("clean_products")
    product_ids = _stored_table_property("clean_products", "product_id")
    stock = _stored_table_property(
        "clean_products", "product_id", "name", "in_stock_units"
    )
    orders = _stored_table_property("clean_orders")
    order_items = _stored_table_property("clean_order_items")
    reviews = _stored_table_property("clean_reviews")
    sessions = _stored_table_property("clean_web_sessions")
    sales = _stored_table_property("sales_fact")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.sales.where(F.col("quantity") > 0)


def dated(df: DataFrame) -> DataFrame:
    """Filter sales, purchases or orders to rows with a non-null ``order_date``."""
    return df.where(F.isnotnull("order_date"))


def build_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``sales_fact`` table with net revenue, cost of goods sold and profit.

    Returns keep their negative quantity, so they offset both revenue and cost. Amounts are
    stored as decimals, so that downstream jobs can sum them exactly, and returned as doubles.
    """
    return cast_decimals_to_double(
        Store(spark, output_dir).replace("sales_fact", Shop(spark, data_dir).sales)
    )
