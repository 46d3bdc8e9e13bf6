"""Ad hoc Spark SQL over the raw shop tables, with business rules exposed as SQL functions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from importlib import resources
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning.orders import is_sold
from tillwise.operators.joins import lookup_join
from tillwise.reports.sql_functions import register_functions
from tillwise.sources.schemas import DATABASE_NAMES, SHOP_TABLES
from tillwise.sources.tables import Sources

_SOURCE_NAMES = {table: source for source, table in DATABASE_NAMES.items()}
# Temp views are session-scoped, so they must not be replaced until the statement is analyzed.
_VIEWS_LOCK = Lock()


def _category_lines(sources: Sources) -> DataFrame:
    categories = sources["products"].select("product_id", "category")
    return lookup_join(
        sources["order_items"], categories, "product_id", ["order_item_id"]
    )


def _sold(lines: DataFrame, sources: Sources) -> DataFrame:
    sold_order_ids = sources["shop_orders"].where(is_sold()).select("order_id")
    items = sources["order_items"]
    return lookup_join(
        lines, sold_order_ids, "order_id", ["order_item_id"], "left_semi", census=items
    )


# Joins that SQL pre-aggregation can't avoid are provided as views so that skewed keys are salted.
JOINED_VIEWS = {
    "category_lines": _category_lines,
    "sold_lines": lambda sources: _sold(sources["order_items"], sources),
    "sold_category_lines": lambda sources: _sold(_category_lines(sources), sources),
}


def _resolve_view(sources: Sources, name: str) -> DataFrame:
    if name in JOINED_VIEWS:
        return JOINED_VIEWS[name](sources)
    return sources[_SOURCE_NAMES.get(name, name)]


def read_sql_statement(name: str) -> str:
    """Read the text of a SQL statement bundled with the library."""
    return (
        resources.files(__package__)
        .joinpath(f"statements/{name}.sql")
        .read_text("utf-8")
    )


def run_sql_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, object] | None = None,
    tables: Iterable[str] = (*SHOP_TABLES, *_SOURCE_NAMES),
) -> DataFrame:
    """Run a Spark SQL statement against the raw ``tables`` in ``data_dir``.

    Tables are also available under their source database names. The statement may call the
    functions in :mod:`tillwise.reports.sql_functions` and use ``:name`` parameter markers, bound
    from ``parameters``. ``tables`` may also include the views ``category_lines`` (order lines of
    known products, with their category), ``sold_lines`` (lines of sold orders) and
    ``sold_category_lines`` (both combined). If no statement is given, an example query returns
    order count and value by payment method and status.
    """
    sources = Sources(spark, data_dir)
    views = {name: _resolve_view(sources, name) for name in tables}
    query = statement or read_sql_statement("order_outcomes_by_payment")
    with _VIEWS_LOCK:
        register_functions(spark)
        for name, view in views.items():
            view.createOrReplaceTempView(name)
        return spark.sql(query, args=dict(parameters or {}))
