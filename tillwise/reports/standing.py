"""Standard business reports, defined by the SQL files in ``statements/``.

Reports read the source tables without cleaning: order lines are not deduplicated, prices are
not capped and strings are not normalized. Amounts are summed exactly and then rounded to two
decimal places, with ties rounded away from zero.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.reports.adhoc import run_sql_statement, read_sql_statement

_PRODUCT_SALES_TABLES = ("sold_lines", "products")
_CUSTOMER_SALES_TABLES = ("order_items", "shop_orders", "shop_customers")
_CUSTOMER_ORDERS_TABLES = ("shop_orders", "shop_customers")


def _run_report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    tables: tuple[str, ...],
    **parameters: object,
) -> DataFrame:
    return run_sql_statement(
        spark, data_dir, read_sql_statement(name), parameters, tables
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, order count and average order value per category for sold orders."""
    return _run_report(spark, data_dir, "category_revenue", ("sold_category_lines",))


def category_revenue_all_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked revenue and order count by category, including cancelled and pending orders."""
    return _run_report(
        spark, data_dir, "category_revenue_all_statuses", ("category_lines",)
    )


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, customers: int = 20
) -> DataFrame:
    """Return the top customers by lifetime spend, with their location and signup date."""
    return _run_report(
        spark,
        data_dir,
        "top_customers_by_spend",
        _CUSTOMER_SALES_TABLES,
        customers=customers,
    )


def monthly_revenue_trend(
    spark: SparkSession, data_dir: str, since: date | None = date(2023, 1, 1)
) -> DataFrame:
    """Return monthly net revenue with the prior month's value, the change and a running total.

    Pass ``since=None`` to include the full history.
    """
    tables = ("order_items", "shop_orders")
    start_date = (since or date.min).isoformat()
    return _run_report(
        spark, data_dir, "monthly_revenue_trend", tables, since=start_date
    )


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of sold lines that are returns (negative quantity) per category."""
    return _run_report(spark, data_dir, "category_return_rate", _PRODUCT_SALES_TABLES)


def customers_active_every_quarter(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 4, 1),
    before: date = date(2024, 12, 31),
) -> DataFrame:
    """Return customers with an order of any status in every calendar quarter of a date range.

    The end date ``before`` is exclusive.
    """
    last_day = before - timedelta(days=1)
    num_quarters = (
        4 * (last_day.year - since.year)
        + (last_day.month - 1) // 3
        - (since.month - 1) // 3
        + 1
    )
    parameters = {
        "since": since.isoformat(),
        "before": before.isoformat(),
        "quarters": num_quarters,
    }
    return _run_report(
        spark,
        data_dir,
        "customers_active_every_quarter",
        _CUSTOMER_ORDERS_TABLES,
        **parameters,
    )


def top_rated_products(
    spark: SparkSession, data_dir: str, products: int = 10, min_reviews: int = 15
) -> DataFrame:
    """Return the top-rated products with at least ``min_reviews`` valid ratings (1 to 5)."""
    parameters = {"products": products, "min_reviews": min_reviews}
    return _run_report(
        spark, data_dir, "top_rated_products", ("reviews", "products"), **parameters
    )


def buyer_sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean session duration and page views per device for customers with any order."""
    return _run_report(
        spark, data_dir, "buyer_sessions_by_device", ("web_sessions", "shop_orders")
    )


def product_rank_in_category(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Dense-rank sold products by net revenue within each category, with an optional row limit."""
    report = _run_report(
        spark, data_dir, "product_rank_in_category", _PRODUCT_SALES_TABLES
    )
    return report if limit is None else report.limit(limit)


def payment_share_by_country(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return each payment method's order count and percentage per country, across all statuses.

    ``limit`` caps the number of rows returned.
    """
    report = _run_report(
        spark, data_dir, "payment_share_by_country", _CUSTOMER_ORDERS_TABLES
    )
    return report if limit is None else report.limit(limit)


def age_group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all orders by age group: count, revenue, average order value and return rate."""
    return _run_report(spark, data_dir, "age_group_performance", _CUSTOMER_SALES_TABLES)
