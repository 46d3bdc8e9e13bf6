"""Helpers for simulating large inputs with a small dataset and inspecting planned shuffles."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tests.support import write_shop

ORDERS, TASK_ROWS = 600, 50


def patch_task_rows():
    return mock.patch("tillwise.operators.joins.TASK_ROWS", TASK_ROWS)


def write_skewed_shop(data_dir, hot_orders: int = 0) -> str:
    """Write a dataset of two-line orders, assigning the first ``hot_orders`` to one customer."""
    customer_ids = [0 if n < hot_orders else n % 200 for n in range(ORDERS)]
    return write_shop(
        data_dir,
        shop_customers=[(n,) for n in range(210)],
        products=[(n, "Kettle", f"Shelf {n % 3}", None, 20.0, 8.0) for n in range(97)],
        shop_orders=[
            (n, customer_id, f"2024-{1 + n % 9:02}-05 10:00:00", "completed")
            for n, customer_id in enumerate(customer_ids)
        ],
        order_items=[
            (n, n // 2, n % 97, n % 7 or -1, 9.5, 0.1) for n in range(2 * ORDERS)
        ],
    )


def widths(df: DataFrame, key: str) -> set[int]:
    """Return the partition counts of shuffles whose first hash partitioning key is ``key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(map(int, re.findall(rf"hashpartitioning\({key}#[^)]*, (\d+)\)", plan)))


def capture_first_stored_df(module, job, spark, data_dir: str) -> DataFrame:
    """Run ``job`` with small tasks and intercept the first DataFrame ``module`` materializes."""
    materialize_patch = mock.patch.object(
        module, "materialize", side_effect=InterruptedError
    )
    with patch_task_rows(), materialize_patch as mock_materialize, pytest.raises(
        InterruptedError
    ):
        job(spark, data_dir)
    return mock_materialize.call_args.args[0]
