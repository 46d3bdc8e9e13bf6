"""Ingest the legacy system and supplier CSV feeds from ``inbox_lines``.

Spark's CSV parser tolerates stray quotes and missing fields. To keep malformed lines from
loading as valid records, each line's format is validated before it is parsed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import finite_or_null
from tillwise.functions.text import strip
from tillwise.operators.joins import lookup_join
from tillwise.session import concurrently
from tillwise.sources.schemas import EXPORT_SCHEMAS, to_ddl
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

LOADED = "loaded"

_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_PATTERNS = {
    "int": r"\A-?[0-9]++\z",
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its expected header and target column names and types."""

    name: str
    header: tuple[str, ...]
    columns: dict[str, str]


LEGACY_FEED = Feed(
    "legacy",
    ("Customer Name", "EMAIL_ADDR", "Signup_Dt", "Home City", "Marketing Segment"),
    {
        name: dtype
        for name, dtype in EXPORT_SCHEMAS["legacy_customers"].items()
        if name != "row_id"
    },
)
CATALOG_FEED = Feed(
    "catalog",
    ("SKU", "item_name", "dept", "list_price_usd", "supplier_cost", "in_stock_units"),
    EXPORT_SCHEMAS["supplier_catalog"],
)


def _fields(feed: Feed) -> Column:
    """Parse a line into string fields; return null for malformed CSV or a wrong field count."""
    line_pattern = r"\A" + ",".join([_CSV_FIELD_PATTERN] * len(feed.columns)) + r"\z"
    fields = F.from_csv(
        "line_text", to_ddl(dict.fromkeys(feed.columns, "string")), _CSV_OPTIONS
    )
    return F.when(F.col("line_text").rlike(line_pattern), fields)


def _cast_field(field: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``; numbers that overflow or aren't plain decimals become null."""
    if dtype == "string":
        return field
    trimmed = F.trim(field)
    number = F.when(trimmed.rlike(_NUMBER_PATTERNS[dtype]), trimmed.try_cast(dtype))
    return finite_or_null(number) if dtype == "double" else number


def _validate_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    header_checks = [
        strip(f"fields.{column}").eqNullSafe(expected_name)
        for column, expected_name in zip(feed.columns, feed.header)
    ]
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", _fields(feed).alias("fields"))
        .groupBy("file_name")
        .agg(F.bool_and(reduce(and_, header_checks)).alias("header_fits"))
    )


def parse_deliveries(inbox_lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate and parse every non-empty data line of a feed.

    ``outcome`` is the first match among 'bad_header', 'malformed', 'bad_value' and 'loaded'.
    Value columns are populated only for loaded lines. Lines are parsed independently, so one
    large file parallelizes as well as many small ones. The result is materialized because Spark
    would otherwise re-parse a line for every field reference in a downstream filter.
    """
    lines = inbox_lines.where(F.col("feed") == feed.name)
    records = lines.where((F.col("line_no") != 1) & (F.col("line_text") != ""))
    typed_records = (
        lookup_join(
            records, _validate_headers(lines, feed), "file_name", ["line_id"], "left"
        )
        .withColumn("fields", _fields(feed))
        .withColumns(
            {
                c: _cast_field(F.col(f"fields.{c}"), dtype)
                for c, dtype in feed.columns.items()
            }
        )
    )
    cast_failures = [
        F.isnotnull(f"fields.{column}") & F.isnull(column) for column in feed.columns
    ]
    outcome = (
        F.when(~F.col("header_fits").eqNullSafe(True), "bad_header")
        .when(F.isnull("fields"), "malformed")
        .when(reduce(or_, cast_failures), "bad_value")
        .otherwise(LOADED)
    )
    parsed = typed_records.withColumn("outcome", outcome).select(
        "line_id",
        "file_name",
        "delivered_on",
        "line_no",
        "line_text",
        "outcome",
        *[F.when(F.col("outcome") == LOADED, F.col(c)).alias(c) for c in feed.columns],
    )
    return materialize(parsed, "inbox")


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_deliveries` with their parsed values."""
    return parsed.where(F.col("outcome") == LOADED).drop("outcome", "line_text")


def refused_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection reason, to report to the sender."""
    return parsed.where(F.col("outcome") != LOADED).select(
        "line_id",
        "file_name",
        "delivered_on",
        "line_text",
        F.col("outcome").alias("reason"),
    )


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    store = Store(spark, output_dir)
    parsed = parse_deliveries(Sources(spark, data_dir)["inbox_lines"], feed)
    concurrently(
        spark,
        lambda: store.replace(f"{feed.name}_loaded_rows", loaded_rows(parsed)),
        lambda: store.replace(f"{feed.name}_refused_lines", refused_lines(parsed)),
    )
    return parsed.drop("delivered_on", "line_no", "line_text")


def load_legacy_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the legacy marketing system's CSV files as strings and return each line's outcome.

    Writes ``legacy_loaded_rows`` and ``legacy_refused_lines``.
    """
    return _load(spark, data_dir, output_dir, LEGACY_FEED)


def load_catalog_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the supplier's CSV files, cast numeric fields and return each line's outcome.

    Writes ``catalog_loaded_rows`` and ``catalog_refused_lines``.
    """
    return _load(spark, data_dir, output_dir, CATALOG_FEED)
