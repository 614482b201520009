"""Clustering of street blocks by their distribution of offense categories."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import collect_at_most
from blotter.operators.fields import select_typed_fields
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize

_MAX_CATEGORIES = 100_000
_MAX_ITERATIONS = 300

# Convergence threshold for centroid movement. Profiles within this distance are treated as equal.
_TOLERANCE = 1e-10


def cluster_blocks(
    incidents: DataFrame, num_clusters: int = 4, min_rows: int = 3, seed: int = 0
) -> DataFrame:
    """Run k-means on the category shares of blocks with at least ``min_rows`` incidents."""
    category_counts = materialize(
        select_typed_fields(incidents, ["block", "category"])
        .groupBy("block", "category")
        .count()
        .groupBy("block")
        .agg(
            F.sum("count").alias("count"),
            F.map_from_entries(F.collect_list(F.struct("category", "count"))).alias(
                "mix"
            ),
        )
        .filter(F.col("count") >= min_rows)
    )
    categories_df = category_counts.select(F.explode(F.map_keys("mix"))).distinct()
    categories = sorted(
        name
        for (name,) in collect_at_most(categories_df, _MAX_CATEGORIES, "categories")
    )
    shares = F.transform(
        F.lit(categories).cast("array<string>"),
        lambda name: F.coalesce(F.try_element_at("mix", name), F.lit(0))
        / F.col("count"),
    )
    blocks = materialize(
        category_counts.select("block", "count", shares.alias("shares"))
    )
    centroids = (
        _fit_centres(blocks, num_clusters, seed) if categories else np.zeros((1, 0))
    )
    return _assign_clusters(blocks, centroids).select(
        "block", "count", "cluster", "distance"
    )


def block_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each street block to one of four clusters, with its distance to the centroid."""
    return cluster_blocks(read_incidents(spark, data_dir))


def _fit_centres(blocks: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Fit ``num_clusters`` centroids, or one per distinct profile if there are fewer profiles.

    MLlib does most of the work, but may stop before convergence or leave a cluster empty. Further
    iterations handle both cases, seeding a missing cluster at the block farthest from its centroid.
    """
    blocks = blocks.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE)
    centroids = np.array(kmeans.fit(blocks).clusterCenters())
    mean = vector_to_array(Summarizer.mean(F.col("features")))
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = sorted(
            _assign_clusters(blocks, centroids)
            .groupBy("cluster")
            .agg(
                mean.alias("mean"), F.max(F.struct("distance", "shares")).alias("worst")
            )
            .collect()
        )
        means = [row.mean for row in cluster_stats]
        farthest_block = max(row.worst for row in cluster_stats)
        if len(means) < num_clusters and farthest_block.distance > _TOLERANCE:
            means.append(farthest_block.shares)
        elif (
            len(means) == len(centroids)
            and np.abs(centroids - means).max() <= _TOLERANCE
        ):
            return centroids
        centroids = np.array(means)
    raise RuntimeError(
        f"the clusters have not settled after {_MAX_ITERATIONS} further steps"
    )


def _assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with("shares", centroid, lambda share, mean: share - mean)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    distances = F.transform(F.array(*map(F.lit, centroids)), squared_distance)
    min_squared_distance = F.array_min("distances")
    return blocks.withColumn("distances", distances).withColumns(
        {
            "cluster": (F.array_position("distances", min_squared_distance) - 1).cast(
                "int"
            ),
            "distance": F.sqrt(min_squared_distance),
        }
    )
