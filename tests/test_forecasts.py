"""Tests for revenue forecasts on synthetic time series with known future values."""

from __future__ import annotations

import pytest

from tests.support import add_file, assert_same_rows, write_shop
from tillwise.revenue.seasons import seasonal_revenue_forecast


def label(month: int) -> str:
    return f"{2022 + month // 12}-{month % 12 + 1:02d}"


def write_shop_with_revenues(data_dir, revenues: dict[int, float]) -> str:
    """Write one sale per month in ``revenues``, whose keys are month offsets from January 2022."""
    return write_shop(
        data_dir,
        products=[(1, "Kettle", "Home")],
        shop_orders=[
            (month, 1, f"{label(month)}-15 12:00:00", "completed") for month in revenues
        ],
        order_items=[
            (month, month, 1, 1, revenue, 0.0) for month, revenue in revenues.items()
        ],
    )


def test_separates_trend_and_seasonality_with_missing_months(spark, tmp_path):
    def revenue(month: int) -> float:
        return 100.0 + 3 * month + {10: 40, 11: 90}.get(month % 12, 0)

    history = {month: revenue(month) for month in range(36) if month not in (4, 11, 30)}
    forecast_df = seasonal_revenue_forecast(
        spark, write_shop_with_revenues(tmp_path, history)
    )
    assert_same_rows(
        forecast_df.select("order_month", "monthly_growth", "predicted_revenue"),
        [(label(month), 3.0, revenue(month)) for month in range(36, 48)],
    )


def test_discontinued_and_new_categories_share_forecast_horizon(spark, tmp_path):
    data_dir = write_shop_with_revenues(tmp_path, dict.fromkeys(range(36), 50.0))
    add_file(data_dir, "products", [(2, "Fad", "Ended"), (3, "Novelty", "New")])
    sales = [(month, 2) for month in range(12, 18)] + [(34, 3), (35, 3)]
    add_file(
        data_dir,
        "order_items",
        [(100 + m, m, product_id, 1, 8.0, 0.0) for m, product_id in sales],
    )
    forecast_df = seasonal_revenue_forecast(spark, data_dir)
    levels = {"Home": 50.0, "Ended": 0.0, "New": 8.0}
    assert_same_rows(
        forecast_df.select("category", "order_month", "predicted_revenue"),
        [
            (category, label(month), level)
            for category, level in levels.items()
            for month in range(36, 48)
        ],
    )
