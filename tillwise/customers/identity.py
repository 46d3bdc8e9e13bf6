"""Finding the same person among the shop's accounts and the legacy export's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.legacy import is_test_account, signup_date
from tillwise.functions.dates import parse_date
from tillwise.functions.text import match_key
from tillwise.operators.components import label_components
from tillwise.operators.fuzzy import within_one_edit
from tillwise.operators.joins import lookup_join
from tillwise.session import concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Sources


def normalise_accounts(customers: DataFrame) -> DataFrame:
    """Return account identity fields, trimmed and lowercased, and null if blank or invalid."""
    return customers.select(
        "customer_id",
        *[match_key(column).alias(column) for column in ("name", "email", "city")],
        parse_date("signup_date").alias("signup_date"),
    )


def normalise_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Return the normalised identity fields of legacy rows, excluding test accounts."""
    return legacy.where(~is_test_account()).select(
        "row_id",
        match_key("customer_name").alias("name"),
        match_key("email_addr").alias("email"),
        match_key("home_city").alias("city"),
        signup_date().alias("signup_date"),
    )


def filter_unmatched_by_email(legacy: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the normalised legacy rows whose email is null or matches no account."""
    return lookup_join(
        legacy, accounts.select("email").distinct(), "email", ["row_id"], "left_anti"
    )


def find_fuzzy_matches(legacy: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each legacy row to the best account in its city with a name within edit distance 1.

    Accounts are pre-aggregated by city and name, and matching runs once per distinct name and
    city, which avoids comparing individual rows and accounts pairwise.
    """
    candidates = accounts.groupBy("city", "name").agg(
        F.min("customer_id").alias("customer_id"), F.count("*").alias("accounts")
    )
    legacy, candidates = concurrently(
        legacy.sparkSession,
        lambda: materialize(legacy.select("row_id", "city", "name"), "rows"),
        lambda: materialize(candidates, "namesakes"),
    )
    best_matches = (
        within_one_edit(legacy, candidates, "name", ["city"])
        .join(candidates.withColumnRenamed("name", "near_text"), ["city", "near_text"])
        .groupBy("city", "name")
        .agg(
            F.min_by("customer_id", F.struct("edits", "customer_id")).alias(
                "customer_id"
            ),
            F.min("edits").alias("name_distance"),
            F.sum("accounts").alias("candidate_count"),
        )
    )
    return lookup_join(legacy, best_matches, ["city", "name"], ["row_id"]).drop(
        "city", "name"
    )


def build_identity_clusters(accounts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Cluster normalised records that match transitively on email or on name, city and signup date.

    Records sharing an email are first collapsed into one node, identified by their minimum record
    key. Nodes sharing a name, city and date are then linked only to the group's minimum node, so
    the graph has at most one edge per record, even for very common values.
    """

    def with_record_key(df: DataFrame, id_col: str, is_legacy: bool) -> DataFrame:
        record_key = F.struct(
            F.lit(is_legacy).alias("is_legacy"), F.col(id_col).alias("id")
        )
        return df.withColumn("record", record_key).drop(id_col)

    records = materialize(
        with_record_key(accounts, "customer_id", False).unionByName(
            with_record_key(legacy, "row_id", True)
        ),
        "records",
    )
    email_groups = records.groupBy("email").agg(F.min("record").alias("node"))
    nodes = materialize(
        lookup_join(records, email_groups, "email", ["record"], "left")
        .withColumn("node", F.coalesce("node", "record"))
        .drop("email"),
        "nodes",
    )
    match_cols = ["name", "city", "signup_date"]
    match_groups = (
        nodes.groupBy(*match_cols)
        .agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
        .where(F.col("least") != F.col("greatest"))
    )
    edges = lookup_join(nodes, match_groups, match_cols, ["record"]).select(
        "node", "least"
    )

    def get_source_name(record_col: str) -> Column:
        return F.when(F.col(f"{record_col}.is_legacy"), "legacy").otherwise("shop")

    return label_components(nodes.select("record", "node"), edges, ["record"]).select(
        get_source_name("record").alias("source_name"),
        F.col("record.id").alias("record_id"),
        get_source_name("root").alias("cluster_source"),
        F.col("root.id").alias("cluster_record_id"),
        F.col("component_size").alias("cluster_size"),
    )


def legacy_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match legacy rows with no email match to accounts by name within the same city.

    Candidates are ranked by edit distance, then by lowest id. ``candidate_count`` shows how
    ambiguous the match is.
    """
    sources = Sources(spark, data_dir)
    accounts = normalise_accounts(sources["shop_customers"])
    legacy = normalise_legacy_rows(sources["legacy_customers"])
    return find_fuzzy_matches(filter_unmatched_by_email(legacy, accounts), accounts)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts and legacy rows that belong to the same person.

    A cluster is identified by its lowest account id or, if it has no account, its lowest row id.
    """
    sources = Sources(spark, data_dir)
    return build_identity_clusters(
        normalise_accounts(sources["shop_customers"]),
        normalise_legacy_rows(sources["legacy_customers"]),
    )
