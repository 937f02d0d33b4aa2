"""Per-category k-means clustering of unit vectors."""

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import vectors
from shelfwise.functions.sampling import SEED
from shelfwise.models import UNBOUNDED_MAX_ITER
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.vectors import (
    l2_normalize,
    nonzero,
    compute_dot_products,
    scale_vectors,
    sum_vectors,
)
from shelfwise.parallel import run_in_parallel
from shelfwise.scratch import checkpointed, create_scratch_dir, staged
from shelfwise.sources import files
from shelfwise.sources.parquet import write_parquet

CLUSTERS = 20
TOLERANCE = 5e-3
_CLUSTER_KEY = ("category", "cluster")


def cluster_vectors(
    df: DataFrame,
    centroids_path: str,
    k: int = CLUSTERS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Replace each non-zero ``vector`` with its ``cluster`` and its ``distance`` to the centroid.

    Duplicate vectors are fitted as one point weighted by their count, so they share a cluster.
    Fitting continues until no centroid moves by more than ``tolerance``. The centroids are written
    to ``centroids_path``, partitioned by category.
    """
    normalized = checkpointed(
        l2_normalize(nonzero(df)).withColumn(
            "key", vectors.fingerprint("vector", "category")
        )
    )
    points = normalized.groupBy("category", "key").agg(
        F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    assigned = staged(_assign_clusters(points, k, seed, tolerance))

    sizes = assigned.groupBy(*_CLUSTER_KEY).agg(F.sum("copies").alias("size"))
    sums = sum_vectors(scale_vectors(assigned, "copies"), _CLUSTER_KEY)
    centroids = scale_vectors(sums.join(sizes, list(_CLUSTER_KEY)), 1 / F.col("size"))
    centroids = write_parquet(
        centroids, centroids_path, partition_by=["category"]
    ).drop("size")

    dot_products = compute_dot_products(
        assigned.select(*_CLUSTER_KEY, "key"),
        centroids,
        assigned.select("key", "vector"),
    )
    centroid_norms = centroids.select(
        *_CLUSTER_KEY, vectors.norm("vector").alias("length")
    )
    squared_distance = F.greatest(
        1 - 2 * F.col("dot") + F.col("length") ** 2, F.lit(0.0)
    )
    distances = lookup_join(dot_products, centroid_norms, _CLUSTER_KEY).select(
        "key",
        "cluster",
        F.round(F.sqrt(squared_distance), vectors.DISTANCE_DECIMALS).alias("distance"),
    )
    return lookup_join(normalized.drop("vector"), distances, ["key"]).drop("key")


def _assign_clusters(
    points: DataFrame, k: int, seed: int, tolerance: float
) -> DataFrame:
    """Cluster the categories in parallel, with each fit reading only its own partition."""
    spark = points.sparkSession
    scratch_dir = create_scratch_dir(spark, "points")
    points = points.withColumn("features", vectors.to_ml_vector("vector"))
    points = write_parquet(points, scratch_dir, partition_by=["category"])

    def fit_category(category: str) -> DataFrame:
        category_df = points.filter(F.col("category") == category)
        kmeans = KMeans(k=k, seed=seed, weightCol="copies", predictionCol="cluster")
        kmeans.setTol(tolerance).setMaxIter(UNBOUNDED_MAX_ITER)
        # The block solver fails when it finds fewer than k initial centroids.
        return kmeans.setSolver("row").fit(category_df).transform(category_df)

    predictions = run_in_parallel(
        spark, fit_category, files.partition_values(spark, scratch_dir, "category")
    )
    empty_df = points.limit(0).withColumn("cluster", F.lit(0))
    return reduce(DataFrame.union, predictions, empty_df).drop("features")
