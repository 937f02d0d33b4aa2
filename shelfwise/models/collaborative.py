"""Item-based nearest-neighbour collaborative filtering on review interactions, without text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.co_reviews import co_reviewed_items, neighbor_scores
from shelfwise.operators.ranking import LIST_LENGTH, collect_ranked, top_k
from shelfwise.operators.recommend import popular_unseen
from shelfwise.schemas import PAIR_KEY, USER_KEY
from shelfwise.sources import files
from shelfwise.sources.parquet import write_parquet

NEIGHBORS_PER_ITEM = 20


def recommend_from_neighbors(
    interactions: DataFrame, neighbors: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unreviewed items, scored by similarity to their reviewed items.

    Short lists are backfilled with popular items. These are scored by their negated popularity
    rank, so they sort last.
    """
    fallbacks = popular_unseen(interactions, interactions, k).select(
        *PAIR_KEY, (-F.col("position")).alias("score")
    )
    candidates = neighbor_scores(interactions, neighbors).unionByName(fallbacks)
    sort_keys = [F.col("score").desc(), "parent_asin"]
    # An item appears at most twice per user, so the top 2k rows hold each top-k item's best score.
    candidates = top_k(
        candidates.withColumn("score", F.round("score", 9)), USER_KEY, sort_keys, 2 * k
    )
    candidates = candidates.groupBy(*PAIR_KEY).agg(F.max("score").alias("score"))
    return top_k(candidates, USER_KEY, sort_keys, k)


def recommend_collaborative(
    interactions: DataFrame,
    output_path: str,
    k: int = LIST_LENGTH,
    neighbors_per_item: int = NEIGHBORS_PER_ITEM,
) -> DataFrame:
    """Compute and write item neighbours and user recommendations from distinct user-item pairs."""
    neighbors = co_reviewed_items(interactions, neighbors_per_item)
    neighbors = write_parquet(neighbors, files.join(output_path, "neighbors"))
    ranked = recommend_from_neighbors(interactions, neighbors, k)
    fields = {"item": "parent_asin", "score": "score"}
    recommendations = collect_ranked(ranked, USER_KEY, fields, "recommendations")
    return write_parquet(recommendations, files.join(output_path, "lists"))
