"""Tests for query plans with broadcast joins disabled: shuffles, pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest
from tests.support import get_supplied_data_dir, write_shop
from tillwise.cleaning.shop import Shop
from tillwise.plans.report_job import REPORTS
from tillwise.reports import standing

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"hashpartitioning\((.*), \d+\), [A-Z]", plan))


def test_line_deduplication_and_order_join_share_one_shuffle(spark, plan_of):
    keys = extract_shuffle_keys(
        plan_of(Shop(spark, get_supplied_data_dir("sf0.01")).sales)
    )
    assert keys == ["order_id"] * 2 + ["product_id, _salt"] * 2


def test_hot_order_is_deduplicated_before_salting(spark, awkward_shop, plan_of):
    keys = extract_shuffle_keys(plan_of(Shop(spark, awkward_shop).sales))
    assert "order_id" not in keys and keys.count("order_id, _salt") == 2


def test_reports_avoid_unsalted_shuffle_on_skewed_order_id(
    spark, awkward_shop, plan_of
):
    for report in (standing.category_revenue, standing.category_return_rate):
        assert "order_id" not in extract_shuffle_keys(
            plan_of(report(spark, awkward_shop))
        )


def test_date_filters_are_pushed_down_to_scan(spark, awkward_shop, plan_of):
    plan = plan_of(standing.customers_active_every_quarter(spark, awkward_shop))
    assert (
        "GreaterThanOrEqual(order_date,2024-04-01), LessThan(order_date,2024-12-31)"
        in plan
    )


@pytest.mark.parametrize("report", REPORTS)
def test_reports_use_no_broadcast_cross_join_or_python_udf(
    spark, awkward_shop, plan_of, report
):
    assert not re.search(
        "Broadcast|Cartesian|Python", plan_of(report(spark, awkward_shop))
    )


@pytest.mark.parametrize("lines", [2000, 4000])
def test_partition_count_scales_with_line_count_without_extra_shuffles(
    spark, tmp_path, monkeypatch, plan_of, lines
):
    monkeypatch.setattr("tillwise.operators.joins.TASK_ROWS", 100)
    data_dir = write_shop(
        tmp_path,
        products=[(n,) for n in range(500)],
        shop_orders=[(n, n, None, "completed") for n in range(lines)],
        order_items=[(n, n, n % 500, 1) for n in range(lines)],
    )
    for df in (Shop(spark, data_dir).sales, standing.category_revenue(spark, data_dir)):
        partition_counts = re.findall(
            r"hashpartitioning\(\w+_id, (\d+)\), [A-Z]", plan_of(df)
        )
        assert partition_counts == [str(lines // 100)] * 4
