"""Product similarity and association rules based on shared customers and baskets.

Products are compared by the cosine similarity of their per-customer purchase quantities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.shop import Shop
from tillwise.functions.money import zero_if_null
from tillwise.operators.components import label_components
from tillwise.operators.cooccurrence import Cooccurrence
from tillwise.operators.joins import is_skewed, lookup_join, required_partition_count
from tillwise.operators.sparse import rank_value
from tillwise.operators.tiles import RANK_DECIMALS
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store


def purchase_history(shop: Shop, *periods: Column) -> DataFrame:
    """Materialize the total ``quantity`` purchased per account and product.

    ``periods`` are additional grouping expressions derived from ``order_date``.
    """
    purchases = shop.purchases
    group_keys = ["customer_id", "product_id"]
    orders = shop.orders.where(F.isnotnull("customer_id"))
    if num_partitions := required_partition_count(orders):
        # Unless customer_id is skewed, the aggregation and the accounts join share one shuffle.
        partition_keys = (
            group_keys if is_skewed(orders, "customer_id") else group_keys[:1]
        )
        purchases = purchases.where(F.isnotnull("customer_id")).repartition(
            num_partitions, *partition_keys
        )
    totals = purchases.groupBy(*group_keys, *periods).agg(
        F.sum("quantity").alias("quantity")
    )
    accounts = shop.accounts.select("customer_id")
    account_totals = lookup_join(
        totals, accounts, "customer_id", ["product_id"], census=orders
    )
    return materialize(account_totals, "history")


def similarities(history: DataFrame) -> DataFrame:
    """Return the similarity of each product pair with a common buyer, lower id first."""
    return (
        Cooccurrence(history)
        .pairs()
        .select("item", "other", "shared", "similarity")
        .toDF("product_a", "product_b", "common_buyers", "similarity")
    )


def affinity_groups(
    history: DataFrame, product_ids: DataFrame, min_buyers: int, min_similarity: float
) -> DataFrame:
    """Find the connected components of the graph of product pairs that meet both thresholds."""
    similar_pairs = Cooccurrence(history).cosines().at_least(min_similarity, min_buyers)
    edges = materialize(similar_pairs.toDF("item", "other"), "links")
    degrees = (
        edges.select(F.explode(F.array("item", "other")).alias("node"))
        .groupBy("node")
        .count()
    )
    nodes = product_ids.toDF("node").join(degrees, "node", "left")
    return label_components(nodes, edges, ["node"]).select(
        F.col("node").alias("product_id"),
        F.col("root").alias("group_id"),
        F.col("component_size").alias("group_size"),
        zero_if_null("count").alias("link_count"),
    )


def basket_contents(shop: Shop) -> DataFrame:
    """Materialize the distinct (order_id, product_id) pairs across all purchases."""
    items = shop.raw["order_items"]
    order_products = (
        items.where(F.col("quantity") > 0).select("order_id", "product_id").distinct()
    )
    matched = lookup_join(
        order_products, shop.product_ids, "product_id", ["order_id"], census=items
    )
    sold_order_ids = shop.sold_orders.select("order_id")
    baskets = lookup_join(
        matched, sold_order_ids, "order_id", ["product_id"], census=items
    )
    return materialize(baskets, "baskets")


def basket_rules(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Compute pairwise association rules from the output of :func:`basket_contents`."""
    basket_count = baskets.agg(F.count_distinct("order_id")).scalar()

    def build_rule(
        antecedent_col: str, consequent_col: str, antecedent_count_col: str
    ) -> Column:
        return F.struct(
            F.col(antecedent_col).alias("product_id"),
            F.col(consequent_col).alias("other_product_id"),
            F.col("shared").alias("pair_orders"),
            (F.col("shared") / F.col(antecedent_count_col)).alias("confidence"),
        )

    # With unit weights, the mass column is the number of baskets containing the product.
    rules = F.array(
        build_rule("item", "other", "mass"), build_rule("other", "item", "other_mass")
    )
    lift = F.col("shared") / (F.col("mass") * F.col("other_mass")) * basket_count
    return (
        Cooccurrence(baskets.select("order_id", "product_id", F.lit(1)))
        .pairs(min_orders)
        .withColumn("lift", lift)
        .select(F.inline(rules), "lift")
    )


def product_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the similarity of each product pair with a common buyer; missing pairs imply 0.

    Pairs are not pruned, so a customer who bought n products contributes n * (n - 1) / 2 rows.
    If the output would be too large, use :func:`approx_similar_products`.
    """
    pairs = similarities(purchase_history(Shop(spark, data_dir)))
    return Store(spark, output_dir).replace("product_similarity", pairs)


def approx_similar_products(
    spark: SparkSession, data_dir: str, neighbours: int = 10, accuracy: float = 0.9
) -> DataFrame:
    """Find each product's approximate nearest neighbours without comparing all pairs.

    Long purchase histories are scanned only until a bound guarantees that the returned
    similarities sum to at least ``accuracy`` times the sum of the true top ``neighbours``.
    Returned similarities are accurate to nine decimal places.
    """
    return (
        Cooccurrence(purchase_history(Shop(spark, data_dir)))
        .nearest(neighbours, accuracy)
        .select("item", "rank", "other", rank_value("similarity") / 10.0**RANK_DECIMALS)
        .toDF("product_id", "similar_rank", "similar_product_id", "similarity")
    )


def product_affinity_groups(
    spark: SparkSession, data_dir: str, min_buyers: int = 3, min_similarity: float = 0.2
) -> DataFrame:
    """Cluster products into connected components of the thresholded similarity graph.

    Each group's id is its lowest product id; an isolated product forms its own group.
    """
    shop = Shop(spark, data_dir)
    return affinity_groups(
        purchase_history(shop), shop.product_ids, min_buyers, min_similarity
    )


def bought_together_rules(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return cross-sell confidence and lift for product pairs in at least ``min_orders`` orders."""
    return basket_rules(basket_contents(Shop(spark, data_dir)), min_orders)
