"""Reconciliation of the legacy marketing export against the shop's customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.customers import normalised_accounts
from tillwise.cleaning.legacy import legacy_records
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Sources

# Maps each account field to the legacy field it is compared with.
COMPARED_FIELDS = {
    "name": "customer_name",
    "city": "home_city",
    "signup_date": "signup_date",
    "email": "email",
}


def _agreement_counts(field: str) -> Column:
    shop_value = F.col(field)
    legacy_value = F.col(f"legacy_{field}")
    # Compare emails across all rows, and other fields across matched accounts only.
    in_scope = (
        F.lit(True) if field == "email" else F.col("email") == F.col("legacy_email")
    )
    conditions = {
        "agree_count": shop_value == legacy_value,
        "differ_count": shop_value != legacy_value,
        "shop_only_count": shop_value.isNotNull() & legacy_value.isNull(),
        "legacy_only_count": shop_value.isNull() & legacy_value.isNotNull(),
        "neither_count": shop_value.isNull() & legacy_value.isNull(),
    }
    counts = [
        F.count_if(in_scope & condition).alias(name)
        for name, condition in conditions.items()
    ]
    return F.struct(F.lit(field).alias("field_name"), *counts)


def field_agreement(accounts_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Compare normalised accounts with legacy records field by field, joining on email."""
    legacy_cols = [
        F.col(source_col).alias(f"legacy_{field}")
        for field, source_col in COMPARED_FIELDS.items()
    ]
    legacy_df = materialize(legacy_df.select("email", *legacy_cols), "records")
    unmatched_df = legacy_df.join(
        accounts_df.select("email").distinct(), "email", "left_anti"
    )
    return (
        lookup_join(accounts_df, legacy_df, "email", ["customer_id"], "left")
        .unionByName(unmatched_df.drop("email"), allowMissingColumns=True)
        .agg(F.array(*map(_agreement_counts, COMPARED_FIELDS)).alias("tallies"))
        .select(F.inline("tallies"))
    )


def legacy_crm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell how far the legacy export can be trusted, field by field."""
    sources = Sources(spark, data_dir)
    return field_agreement(
        normalised_accounts(sources["shop_customers"]),
        legacy_records(sources["legacy_customers"]),
    )
