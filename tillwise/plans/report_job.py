"""The job that stores the ten standing reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.run import control_totals
from tillwise.reports import standing
from tillwise.session import concurrently
from tillwise.sources.schemas import SHOP_TABLES
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

# Each report and the column by whose sum it is reconciled.
REPORTS = {
    standing.category_revenue: "total_revenue",
    standing.top_customers_by_spend: "lifetime_spend",
    standing.monthly_revenue_trend: "monthly_revenue",
    standing.category_return_rate: "return_items",
    standing.customers_active_every_quarter: "quarters_active",
    standing.top_rated_products: "review_count",
    standing.buyer_sessions_by_device: "total_sessions",
    standing.product_rank_in_category: "total_revenue",
    standing.payment_share_by_country: "method_order_count",
    standing.age_group_performance: "net_revenue",
}


def run_business_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ten SQL reports over the raw tables and store each under its name.

    Returns each report's row count and control total, as read back from the stored rows.
    """
    Sources(spark, data_dir).register_views(SHOP_TABLES)
    store = Store(spark, output_dir)

    def store_report(report: Callable[[SparkSession, str], DataFrame]) -> None:
        store.replace(report.__name__, report(spark, data_dir))

    concurrently(spark, *[partial(store_report, report) for report in REPORTS])
    return control_totals(
        store, {report.__name__: c for report, c in REPORTS.items()}, "report"
    )
