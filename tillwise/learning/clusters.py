"""K-means customer segmentation, as an alternative to fixed RFM score bands."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.shop import Shop
from tillwise.customers.rfm import rfm_measures
from tillwise.functions.money import zero_if_null
from tillwise.session import concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store

FEATURE_COLUMNS = ("z_recency", "z_frequency", "z_monetary")
# Initial centroids are fitted on points binned into a grid with this many cells per standard
# deviation. K-means runs over the cells once per seed, and the lowest-cost model is kept.
CELLS_PER_UNIT = 32
CELLS_PER_TASK = 5_000
SEEDS = (1, 2, 3)
# Iteration over the full dataset has converged when no centroid moves further than this.
TOLERANCE = 5e-3


def _deterministic_mean(value: Column) -> Column:
    """Compute a mean using a decimal sum, so the result does not depend on row order."""
    return F.try_divide(
        F.sum(value.cast("decimal(38,16)")).cast("double"), F.count("*")
    )


def standardise_rfm(measures: DataFrame) -> DataFrame:
    """Return z-scores of each buyer's recency, log frequency and log spend."""
    buyers = measures.where(F.col("frequency") > 0).select(
        "customer_id",
        F.col("recency").cast("double").alias("z_recency"),
        F.log("frequency").alias("z_frequency"),
        F.log1p(F.greatest("monetary", F.lit(0))).alias("z_monetary"),
    )

    def compute_stddev(feature: str) -> Column:
        return F.when(
            F.min(feature) < F.max(feature),
            F.sqrt(_deterministic_mean(F.col(feature) ** 2)),
        ).alias(feature)

    means = buyers.agg(
        *[zero_if_null(_deterministic_mean(F.col(c))).alias(c) for c in FEATURE_COLUMNS]
    ).first()
    centred = buyers.withColumns({c: F.col(c) - means[c] for c in FEATURE_COLUMNS})
    stddevs = centred.agg(*map(compute_stddev, FEATURE_COLUMNS)).first()
    return centred.withColumns(
        {
            c: F.col(c) / stddevs[c] if stddevs[c] else F.lit(0.0)
            for c in FEATURE_COLUMNS
        }
    )


def _aggregate_grid_cells(points: DataFrame) -> DataFrame:
    """Bin the points into grid cells and return each cell's ``count`` and mean.

    Z-scores are concentrated near 0, so the number of non-empty cells plateaus as the data grows.
    """
    cell_keys = [F.floor(F.col(c) * CELLS_PER_UNIT) for c in FEATURE_COLUMNS]
    means = [_deterministic_mean(F.col(c)).alias(c) for c in FEATURE_COLUMNS]
    cells = points.groupBy(*cell_keys).agg(F.count("*").alias("count"), *means)
    return materialize(cells.select(*FEATURE_COLUMNS, "count"), "cells")


def _find_initial_centroids(cells: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run over the weighted cells.

    MLlib samples its initial centroids per partition, so the cells are partitioned and sorted
    by value to make the result deterministic.
    """
    num_cells = cells.count()
    if num_cells <= num_clusters:
        return sorted(map(list, cells.select(*FEATURE_COLUMNS).collect()))
    training_data = (
        cells.repartition(math.ceil(num_cells / CELLS_PER_TASK), *FEATURE_COLUMNS)
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .select(array_to_vector(F.array(*FEATURE_COLUMNS)).alias("features"), "count")
    )
    # Unlike the block solver, the row solver handles having fewer initial centroids than clusters.
    kmeans = KMeans(
        k=num_clusters, weightCol="count", initSteps=num_clusters, solver="row"
    )
    kmeans.setParams(maxIter=100, tol=TOLERANCE)
    models = concurrently(
        cells.sparkSession,
        *[partial(kmeans.fit, training_data, {kmeans.seed: s}) for s in SEEDS],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means centroids and return them in ascending order of spend.

    Runs Lloyd's algorithm over all points until convergence, warm-started from a clustering of
    grid cells to skip the many early iterations. While there are too few clusters, a new one is
    seeded with the outermost point of a cluster that has more than one distinct point.
    """
    centroids = _find_initial_centroids(_aggregate_grid_cells(points), num_clusters)
    point = F.array(*FEATURE_COLUMNS)
    while centroids:
        centroids.sort(key=lambda centroid: centroid[::-1])
        mean = F.array(*[_deterministic_mean(F.col(c)) for c in FEATURE_COLUMNS]).alias(
            "mean"
        )
        extremes = F.array_distinct(F.array(F.min(point), F.max(point))).alias("ends")
        cluster_stats = sorted(
            points.groupBy(nearest_centroid(centroids)).agg(mean, extremes).collect()
        )
        new_centroids = [row.mean for row in cluster_stats]
        seed_candidates = [
            (math.dist(p, row.mean), p)
            for row in cluster_stats
            if row.ends[1:]
            for p in row.ends
        ]
        if len(new_centroids) < num_clusters and seed_candidates:
            new_centroids.append(max(seed_candidates)[1])
        elif (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, centroids, new_centroids)) <= TOLERANCE
        ):
            break
        centroids = new_centroids
    return centroids


def nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the 1-based index of the centroid closest to each point."""
    distances = F.array(
        *[
            sum((F.col(c) - coord) ** 2 for c, coord in zip(FEATURE_COLUMNS, centroid))
            for centroid in centroids
        ]
    ).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int")


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend; cluster 1 has the lowest spend.

    Also writes ``behaviour_cluster_centres``, with each cluster's size and centroid.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    measures = rfm_measures(shop.sales, shop.accounts, shop.orders)
    points = materialize(standardise_rfm(measures), "points")
    assignments = points.withColumn(
        "cluster_id", nearest_centroid(fit_centroids(points, clusters))
    )
    stored_assignments = store.replace("customer_behaviour_clusters", assignments)
    centroids = stored_assignments.groupBy("cluster_id").agg(
        F.count("*").alias("customer_count"),
        *[F.avg(c).alias(c) for c in FEATURE_COLUMNS],
    )
    store.replace("behaviour_cluster_centres", centroids)
    return stored_assignments
