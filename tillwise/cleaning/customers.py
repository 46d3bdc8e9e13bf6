"""Build the customer master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.legacy import legacy_records
from tillwise.functions.dates import parse_date
from tillwise.functions.text import fold, strip, title_case
from tillwise.operators.joins import lookup_join
from tillwise.operators.quantiles import integer_median
from tillwise.sources.tables import Sources

# Defaults for missing values in the customer master.
FILL_DEFAULTS = {
    "marketing_segment": "STANDARD",
    "city": "Unknown",
    "gender": "Not Specified",
}


def normalised_accounts(customers: DataFrame) -> DataFrame:
    """Trim and case-normalise text columns and parse the signup date, leaving nulls unfilled."""
    return customers.withColumns(
        {
            "email": fold("email"),
            "signup_date": parse_date("signup_date"),
            **{
                column: title_case(strip(column))
                for column in ("name", "city", "gender")
            },
        }
    )


def with_legacy_segment(accounts: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Add the ``marketing_segment`` that the legacy export has for each normalised email."""
    segments = legacy_records(legacy_df).select("email", "marketing_segment")
    return lookup_join(accounts, segments, "email", ["customer_id"], "left")


def build_customer_master(customers: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Normalise accounts, add the legacy marketing segment and impute missing values."""
    median_age = F.lit(integer_median(customers, "age")).cast("int")
    return (
        with_legacy_segment(normalised_accounts(customers), legacy_df)
        .fillna(FILL_DEFAULTS)
        .withColumn("age", F.coalesce("age", median_age))
        .select(*customers.columns, "marketing_segment")
    )


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the customer master, one row per account.

    Text is normalised and the legacy marketing segment is joined on email. Missing ages are
    imputed with the median; a missing segment, city or gender is filled with a default value.
    """
    sources = Sources(spark, data_dir)
    store = sources.stamping_store(output_dir, "shop_customers", "legacy_customers")
    master_df = build_customer_master(
        sources["shop_customers"], sources["legacy_customers"]
    )
    return store.replace("clean_customers", master_df)
