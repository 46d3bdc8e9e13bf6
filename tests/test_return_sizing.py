"""Tests that return-rate aggregations target a fixed number of rows per partition."""

from __future__ import annotations

from unittest import mock

from tests.sizing import ORDERS, TASK_ROWS, write_skewed_shop, patch_task_rows, widths
from tests.support import assert_same_rows
from tillwise.cleaning.shop import Shop
from tillwise.learning import returns


def test_partition_count_scales_with_line_count_without_changing_features(
    spark, tmp_path
):
    sales = Shop(spark, write_skewed_shop(tmp_path, hot_orders=150)).sales
    spy = mock.patch.object(returns, "materialize", wraps=returns.materialize)
    with patch_task_rows(), spy as materialize:
        examples = returns.build_return_examples(sales, returns.TRAINING_END)
    for key in ("customer_id", "product_id"):
        partition_counts = [
            widths(call.args[0], key) for call in materialize.call_args_list
        ]
        assert set().union(*partition_counts) == {2 * ORDERS // TASK_ROWS}
    assert_same_rows(
        examples, returns.build_return_examples(sales, returns.TRAINING_END)
    )
