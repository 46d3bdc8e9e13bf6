"""Compare closed-form lead-time demand with a numerical convolution of 30 daily distributions."""

from __future__ import annotations

import math
from datetime import date
from functools import cache
from statistics import NormalDist

import numpy as np
import pytest

from tests.small_shop import TABLES
from tests.support import collect_rows, table, write_shop
from tillwise.inventory.reorder import reorder_point_backtest

DEMAND_PROFILE_SCHEMA = (
    "product_id bigint, name string, in_stock_units int,"
    " mean_daily_demand double, std_daily_demand double"
)
STEPS_PER_DEVIATION = 100


@cache
def lead_time_cdf(mean: float, std: float):
    """Return the CDF of total 30-day demand, with daily demand normal and clipped at zero."""
    step = std / STEPS_PER_DEVIATION
    bin_edges = (np.arange(math.ceil((mean + 8 * std) / step)) + 0.5) * step
    daily_pmf = np.diff([0.0, *map(NormalDist(mean, std).cdf, bin_edges)])
    size = 30 * len(daily_pmf)
    cdf = np.cumsum(np.fft.irfft(np.fft.rfft(daily_pmf, size) ** 30, size))
    return lambda units: float(
        np.interp(units, (np.arange(size) + 0.5) * step, cdf, left=0)
    )


@pytest.mark.parametrize(
    ("start", "windows"),
    [(date(2024, 1, 10), []), (date(2024, 10, 12), [1] * 6), (date(2024, 10, 13), [])],
)
def test_backtest_requires_prior_history_and_complete_window(
    spark, tmp_path, start, windows
):
    rows = collect_rows(
        reorder_point_backtest(spark, write_shop(tmp_path, **TABLES), start)
    )
    assert [row.window_count for row in rows] == windows
