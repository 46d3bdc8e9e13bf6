"""Acceptance checks on the cleaned tables and the trend model."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.orders import LINE_DEDUP_KEYS
from tillwise.cleaning.shop import Shop
from tillwise.functions.money import total
from tillwise.revenue.forecast import trend_fit
from tillwise.revenue.monthly import monthly_revenue
from tillwise.session import concurrently

# Minimum fraction of the variance in monthly revenue that the trend should explain.
MIN_R2 = 0.8


def _evaluate_check(
    name: str,
    observed_df: DataFrame,
    predicate: Callable[[Column, Column], Column],
    expected: Column,
) -> DataFrame:
    """Compare the single value in ``observed_df`` with ``expected``; nulls always fail."""
    return observed_df.select(
        F.lit(name).alias("check_name"),
        expected.cast("double").alias("expected"),
        observed_df[0].cast("double").alias("observed"),
    ).withColumn(
        "passed", predicate(F.col("observed"), F.col("expected")).eqNullSafe(True)
    )


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("rows"))


def run_shop_checks(shop: Shop) -> DataFrame:
    """Run five checks on the shop's cleaned views, returning expected and observed values."""
    customers_df, products_df = concurrently(
        shop.spark, lambda: shop.customers, lambda: shop.products
    )
    raw_customer_count_df = _rows(shop.raw["shop_customers"])
    raw_product_count_df = _rows(shop.raw["products"])
    key_counts_df = shop.order_items.groupBy(*LINE_DEDUP_KEYS).count()
    duplicate_count_df = key_counts_df.agg(total(F.col("count") - 1).alias("repeats"))
    max_price_df = products_df.agg(F.max("unit_price").alias("price"))
    r2_df = trend_fit(monthly_revenue(shop.sales)).select("r2")
    return reduce(
        DataFrame.union,
        [
            _evaluate_check(
                "customer_count",
                _rows(customers_df),
                operator.eq,
                raw_customer_count_df.scalar(),
            ),
            _evaluate_check(
                "product_count",
                _rows(products_df),
                operator.eq,
                raw_product_count_df.scalar(),
            ),
            _evaluate_check(
                "item_duplicates", duplicate_count_df, operator.eq, F.lit(0)
            ),
            _evaluate_check(
                "max_list_price", max_price_df, operator.le, shop.fence.limit()
            ),
            _evaluate_check("regression_r2", r2_df, operator.ge, F.lit(MIN_R2)),
        ],
    )


def diagnostic_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that cleaning kept all master rows, left no duplicates or outliers, and the trend fits.

    Failed checks are reported in the result and do not raise.
    """
    return run_shop_checks(Shop(spark, data_dir))
