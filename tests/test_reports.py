"""Tests for SQL report parameters, ad hoc queries and the CLI."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.support import assert_same_rows, collect_rows, fetch_sql_rows, write_shop
from tillwise import cli
from tillwise.jobs import discover_jobs
from tillwise.reports import standing
from tillwise.reports.adhoc import run_sql_statement

ORDER_TIMES = [
    "2022-12-31 23:59:59",
    "2023-01-01 00:00:00",
    "2023-03-31 00:00:00",
    "2023-02-30",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a dataset with one customer and four orders, each worth exactly 1.005."""
    return write_shop(
        tmp_path_factory.mktemp("reports"),
        shop_customers=[(7,)],
        shop_orders=[(n, 7, time, "completed") for n, time in enumerate(ORDER_TIMES)],
        order_items=[(n, n, 1, 1, 2.01, 0.5) for n in range(4)],
    )


def test_full_revenue_trend_rounds_half_up_after_aggregation(spark, data_dir):
    assert collect_rows(
        standing.monthly_revenue_trend(spark, data_dir, since=None)
    ) == [
        ("2022-12", 1.01, None, None, 1.01),
        ("2023-01", 1.01, 1.01, 0.0, 2.01),
        ("2023-03", 1.01, 1.01, 0.0, 3.02),
    ]


@pytest.mark.parametrize(
    ("before", "quarters"), [(date(2023, 4, 1), [2]), (date(2023, 4, 2), [])]
)
def test_date_range_determines_required_quarters(spark, data_dir, before, quarters):
    active_df = standing.customers_active_every_quarter(
        spark, data_dir, date(2022, 10, 1), before
    )
    assert [row.quarters_active for row in active_df.collect()] == quarters


def test_top_n_customers_are_prefix_of_longer_ranking(spark, awkward_shop):
    ranked = fetch_sql_rows("top_customers_by_spend", awkward_shop)
    ranked.sort(key=lambda row: (-row.lifetime_spend, row.customer_id))
    assert (
        collect_rows(standing.top_customers_by_spend(spark, awkward_shop, customers=5))
        == ranked[:5]
    )


def test_adhoc_sql_supports_parameters_and_custom_functions(spark, data_dir):
    statement = """
        SELECT count(*), to_hundredths(sum(line_revenue(quantity, unit_price, discount)))
        FROM order_items JOIN shop_orders USING (order_id)
        WHERE is_sold(status) AND is_valid_time(order_date) AND order_date >= :since
    """
    assert collect_rows(
        run_sql_statement(spark, data_dir, statement, {"since": "2023"})
    ) == [(2, 2.01)]


def test_adhoc_sql_supports_sqlite_table_names_and_strftime(spark, data_dir):
    statement = """
        SELECT STRFTIME('%Y-%m', o.order_date), STRFTIME('%d at %H:%M:%S', o.order_date)
        FROM orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_id IN (0, 3)
    """
    actual = run_sql_statement(spark, data_dir, statement)
    assert_same_rows(actual, [("2022-12", "31 at 23:59:59"), (None, None)])


def test_raw_report_includes_outlier_price(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, products=[(1,)], order_items=[(1, 1, 1, 3, 1e15, 0.5)]
    )
    assert collect_rows(standing.category_revenue_all_statuses(spark, data_dir)) == [
        (None, 1.5e15, 1)
    ]


def test_strftime_format_codes_match_python(spark, data_dir):
    pattern = "%w|%j|%W|%U|%V|%u|%F %T|%%Y %%%m"
    start = datetime(2020, 12, 20, tzinfo=timezone.utc)
    times = [start + timedelta(hours=29 * n) for n in range(950)]
    statement = (
        f"SELECT strftime('{pattern}', col), strftime('%s', col) FROM explode(:times)"
    )
    time_strings = [f"{time:%F %T}" for time in times]
    actual = run_sql_statement(spark, data_dir, statement, {"times": time_strings})
    assert collect_rows(actual) == [
        (time.strftime(pattern), f"{time.timestamp():.0f}") for time in times
    ]


@pytest.mark.parametrize("pattern", ["%Y-%q", "100%"])
def test_strftime_rejects_unknown_format_code(spark, data_dir, pattern):
    statement = f"SELECT strftime('{pattern}', order_date) FROM orders"
    with pytest.raises(Exception, match="strftime does not know a code"):
        run_sql_statement(spark, data_dir, statement).collect()


@pytest.mark.parametrize(
    "report", [standing.product_rank_in_category, standing.payment_share_by_country]
)
def test_limit_returns_first_rows(spark, awkward_shop, report):
    assert (
        collect_rows(report(spark, awkward_shop, limit=5))
        == collect_rows(report(spark, awkward_shop))[:5]
    )


def test_cli_registers_every_job():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "folder"]).job is job
    assert "import_sources" in parser.format_help()


def test_cli_passes_options_and_writes_results(spark, data_dir, tmp_path, capsys):
    args = ["monthly_revenue_trend", data_dir, "--since", "2023-02-01"]
    cli.main([*args, "--parquet", str(tmp_path / "trend")])
    output_df = spark.read.parquet(str(tmp_path / "trend"))
    assert_same_rows(output_df, [("2023-03", 1.01, None, None, 1.01)])
    cli.main(args)
    assert "2023-03" in capsys.readouterr().out


def test_cli_reports_missing_source(spark, tmp_path):
    with pytest.raises(SystemExit, match="source reviews is missing"):
        cli.main(["clean_reviews", str(tmp_path)])
