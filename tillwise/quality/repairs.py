"""Audits of the values imputed and the prices capped during cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.customers import (
    FILL_DEFAULTS,
    normalised_accounts,
    with_legacy_segment,
)
from tillwise.cleaning.orders import distinct_lines
from tillwise.cleaning.products import cap_price, with_supplier_stock
from tillwise.cleaning.shop import Shop
from tillwise.functions.money import (
    cast_decimals_to_double,
    line_revenue,
    safe_divide,
    total,
)
from tillwise.operators.joins import lookup_join
from tillwise.operators.quantiles import integer_median
from tillwise.quality.catalog import price_outliers
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Sources, column_profile


def summarise_missing_values(
    table_name: str, df: DataFrame, fill_values: Mapping[str, object]
) -> DataFrame:
    """Return the null count, null rate and imputed value for each column in ``fill_values``."""
    fill_array = F.array(
        *[F.lit(value).cast("string") for value in fill_values.values()]
    )
    return column_profile(table_name, df.select(*fill_values)).select(
        F.col("source_name").alias("table_name"),
        "column_name",
        "row_count",
        F.col("null_count").alias("missing_rows"),
        safe_divide("null_count", "row_count").alias("missing_share"),
        F.element_at(fill_array, F.col("column_no")).alias("fill_value"),
    )


def price_corrections(shop: Shop) -> DataFrame:
    """Compare each price outlier's revenue when capped at the upper fence and at supplier price."""
    supplier_prices_df = (
        shop.raw["supplier_catalog"]
        .groupBy(F.col("sku").alias("product_id"))
        .agg(F.min("list_price_usd").alias("supplier_price"))
    )
    outliers_df = materialize(
        price_outliers(shop.raw["products"], shop.fence)
        .select("product_id", "unit_price", "upper_fence")
        .join(supplier_prices_df, "product_id", "left"),
        "outliers",
    )
    # Filter first so that only the few order lines for outlier products need cleaning.
    proposals_df = outliers_df.select("product_id", "supplier_price")
    items_df = shop.raw["order_items"]
    lines_df = lookup_join(
        items_df, proposals_df, "product_id", ["order_item_id"], "left_semi"
    )
    lines_df = materialize(lines_df, "lines")
    sales_df = shop.sales_of(distinct_lines(lines_df), census=lines_df)
    revenue_df = (
        lookup_join(
            sales_df, proposals_df, "product_id", ["order_item_id"], census=lines_df
        )
        .withColumn("corrected_price", cap_price("unit_price", F.col("supplier_price")))
        .groupBy("product_id")
        .agg(
            total("net_revenue").alias("capped_revenue"),
            total(line_revenue("corrected_price")).alias("corrected_revenue"),
        )
    )
    return outliers_df.join(
        cast_decimals_to_double(revenue_df), "product_id", "left"
    ).fillna(0, revenue_df.columns[1:])


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the customer and product master data is imputed."""
    sources = Sources(spark, data_dir)
    customers_df = sources["shop_customers"]
    catalog_df = sources["supplier_catalog"]
    accounts_df = with_legacy_segment(
        normalised_accounts(customers_df), sources["legacy_customers"]
    )
    account_fill_values = {**FILL_DEFAULTS, "age": integer_median(customers_df, "age")}
    stock_fill_values = {"in_stock_units": integer_median(catalog_df, "in_stock_units")}
    return summarise_missing_values(
        "clean_customers", accounts_df, account_fill_values
    ).union(
        summarise_missing_values(
            "clean_products",
            with_supplier_stock(sources["products"], catalog_df),
            stock_fill_values,
        )
    )


def price_correction_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the supplier's list price for each mistyped price and report the revenue impact.

    The upper outlier fence is still far above the true price of a cheap product, so even its
    cleaned revenue is overstated. Without a supplier price, capped and corrected revenue are equal.
    """
    return price_corrections(Shop(spark, data_dir))
