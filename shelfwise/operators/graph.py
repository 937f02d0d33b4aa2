"""Find connected components of the rating graph and groups of near-duplicate items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.operators.skew import lookup_join
from shelfwise.schemas import ITEM_KEY
from shelfwise.search import neighbors

MAX_VARIANT_DISTANCE = 0.6


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Assign each user and item to its connected component, identified by the smallest user id."""
    # A one-letter prefix prevents collisions between user and item ids.
    edges = ratings.select(
        F.concat(F.lit("u"), "user_id").alias("source"),
        F.concat(F.lit("i"), "parent_asin").alias("target"),
    )
    nodes = connected_components(edges).select(
        F.when(F.col("node").startswith("u"), "user").otherwise("item").alias("side"),
        F.substr("node", F.lit(2)).alias("id"),
        F.col("component").alias("island"),
    )
    is_user = F.col("side") == "user"
    component_stats = nodes.groupBy("island").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component"),
        F.count_if(is_user).alias("component_users"),
        F.count_if(~is_user).alias("component_items"),
    )
    return lookup_join(nodes, component_stats, ["island"]).drop("island")


def find_variant_groups(
    item_vectors: DataFrame, max_distance: float = MAX_VARIANT_DISTANCE
) -> DataFrame:
    """Group items in a category that are transitively connected by vectors within ``max_distance``.

    A group is identified by its smallest item key. An item with no neighbours forms its own group.
    """
    edges = neighbors.build_spanning_edges(
        item_vectors.withColumnRenamed("parent_asin", "id"), max_distance
    )
    # Categories are directory names, so the first slash in a node id is an unambiguous delimiter.
    endpoint_cols = {
        endpoint: F.concat_ws("/", "category", endpoint)
        for endpoint in ("source", "target")
    }
    labels = connected_components(edges.withColumns(endpoint_cols))
    items = (
        item_vectors.select(*ITEM_KEY, F.concat_ws("/", *ITEM_KEY).alias("node"))
        .join(labels, "node", "left")
        .select(*ITEM_KEY, F.coalesce("component", "node").alias("label"))
    )
    groups = items.groupBy("label").agg(
        F.min("parent_asin").alias("group_asin"), F.count("*").alias("group_size")
    )
    return lookup_join(items, groups, ["label"]).drop("label")
