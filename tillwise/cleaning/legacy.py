"""Clean the legacy marketing customer export: parse mixed dates, drop invalid rows, deduplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import detect_legacy_date_format, parse_legacy_date
from tillwise.functions.text import fold, strip, title_case
from tillwise.sources.tables import Sources

# Case normaliser for each field that is merged by taking the customer's earliest non-null value.
_FIELD_NORMALISERS = {
    "customer_name": title_case,
    "home_city": title_case,
    "marketing_segment": F.upper,
}


def signup_date() -> Column:
    """Parse the legacy signup date, returning null if it matches none of the four formats."""
    return parse_legacy_date(strip("signup_dt"))


def is_test_account() -> Column:
    """Return whether the legacy name or email contains 'test' (case-insensitive); never null."""
    name = F.lower("customer_name")
    email = F.lower("email_addr")
    return (name.contains("test") | email.contains("test")).eqNullSafe(True)


def with_standard_dates(legacy_df: DataFrame) -> DataFrame:
    """Add the parsed ``signup_date`` and, for valid dates, the source format as ``date_form``."""
    return legacy_df.withColumn("signup_date", signup_date()).withColumn(
        "date_form",
        F.when(
            F.isnotnull("signup_date"), detect_legacy_date_format(strip("signup_dt"))
        ),
    )


def build_merge_candidates(
    legacy_df: DataFrame, position_column: str = "row_id", delivered: bool = False
) -> DataFrame:
    """Convert each valid row to per-field merge candidates, keyed by email.

    A candidate is a struct of sort keys followed by the field value. Precedence is earliest date
    (nulls last), then the original export before ``delivered`` files, then ``position_column``.
    Merging takes the minimum, so candidates can be merged incrementally and in any order.
    """
    is_valid = (
        F.isnotnull("customer_name") & F.isnotnull("email_addr") & ~is_test_account()
    )

    def build_candidate(field: str) -> Column:
        candidate = F.struct(
            F.isnull("signup_date").alias("undated"),
            "signup_date",
            F.lit(delivered).alias("delivered"),
            F.col(position_column).alias("position"),
            strip(field).alias("value"),
        )
        return F.when(F.isnotnull(field), candidate).alias(field)

    return (
        legacy_df.where(is_valid)
        .withColumn("signup_date", signup_date())
        .select(
            fold("email_addr").alias("email"),
            *[build_candidate(field) for field in _FIELD_NORMALISERS],
            "signup_date",
            F.lit(1).cast("bigint").alias("source_rows"),
            F.lit(int(delivered)).cast("bigint").alias("new_rows"),
        )
    )


def merge_candidates_by_email(candidates: DataFrame) -> DataFrame:
    """Keep the highest-precedence candidate per email and field; the output can be merged again."""
    return candidates.groupBy("email").agg(
        *[
            F.min(column).alias(column)
            for column in [*_FIELD_NORMALISERS, "signup_date"]
        ],
        F.sum("source_rows").alias("source_rows"),
        F.sum("new_rows").alias("new_rows"),
    )


def resolve_merged_fields(merged_df: DataFrame) -> DataFrame:
    """Replace each selected candidate struct with its case-normalised value."""
    return merged_df.withColumns(
        {
            field: normalise(F.col(f"{field}.value"))
            for field, normalise in _FIELD_NORMALISERS.items()
        }
    )


def legacy_records(legacy_df: DataFrame) -> DataFrame:
    """Return one normalised record per email in the legacy export."""
    return resolve_merged_fields(
        merge_candidates_by_email(build_merge_candidates(legacy_df))
    ).drop("new_rows")


def standardize_legacy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each legacy row's signup date and report its source format.

    Invalid dates become null; day and month are never swapped or rolled over.
    """
    parsed_df = with_standard_dates(Sources(spark, data_dir)["legacy_customers"])
    return parsed_df.select("row_id", "signup_dt", "signup_date", "date_form")


def dedup_legacy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy export into one record per email address.

    Test accounts and rows without a name or an email are dropped. Name, city and segment each
    come from the earliest row that has them; ``source_rows`` counts the rows merged.
    """
    return legacy_records(Sources(spark, data_dir)["legacy_customers"])
