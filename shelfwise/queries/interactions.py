"""Queries on user-item interactions: support filters, sampling and the rating graph."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import co_reviews, graph, interactions, parsing, tables
from shelfwise.plans import preparation
from shelfwise.queries.inputs import QueryInputs
from shelfwise.schemas import PAIR_KEY, REVIEW

SUPPORT_THRESHOLD_GRID = (1, 2, 3, 5, 10, 20)


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gzipped review lines and keep items, then users, with at least five interactions."""
    inputs = QueryInputs(spark, data_dir)
    source = inputs.delivery(REVIEW, compression="gzip")
    return preparation.filter_min_support(spark, source, inputs.output("interactions"))


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions, users and items retained from the review lines per support threshold."""
    interactions_df = parsing.read_interactions(
        QueryInputs(spark, data_dir).spread_table("review_lines")
    )
    return interactions.sweep_support_thresholds(
        interactions_df, SUPPORT_THRESHOLD_GRID
    )


def five_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-core of the typed ratings, where every user and item has at least five rows."""
    inputs = QueryInputs(spark, data_dir)
    return preparation.compute_k_core(
        spark, inputs.path("typed_ratings"), inputs.output("core"), k=5
    )


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean reviews for a deterministic 20% user sample, as a smaller working set."""
    sampled_reviews = interactions.sample_user_histories(
        QueryInputs(spark, data_dir).reviews
    )
    return sampled_reviews.select(*PAIR_KEY, "rating", "timestamp")


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs in the deterministic 20% sample."""
    return interactions.sample_users(QueryInputs(spark, data_dir).reviews)


def keep_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical reviews of users who appear in the new batch."""
    inputs = QueryInputs(spark, data_dir)
    new_interactions = parsing.read_interactions(inputs.spread_table("review_lines"))
    return interactions.keep_user_histories(
        inputs.reviews.select(*PAIR_KEY, "rating"), new_interactions
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user-item pair, the input matrix for graphs and models."""
    return QueryInputs(spark, data_dir).current_ratings


def co_reviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-reviewed items for each item, normalized for popularity."""
    ratings = tables.with_constant_category(
        QueryInputs(spark, data_dir).current_ratings
    )
    return co_reviews.co_reviewed_items(ratings).drop("category")


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-item graph's connected components; collaborative filtering cannot span them."""
    return graph.find_rating_components(QueryInputs(spark, data_dir).current_ratings)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the columns of valid typed ratings to match the interaction schema."""
    return interactions.to_interactions(
        QueryInputs(spark, data_dir).table("typed_ratings")
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed ratings per item key, including the null key."""
    return tables.count_by(
        QueryInputs(spark, data_dir).table("typed_ratings"), "parent_asin"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the clean reviews."""
    return tables.distinct_keys(QueryInputs(spark, data_dir).reviews, "user_id")


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with at least five valid ratings."""
    return tables.frequent_keys(project_columns(spark, data_dir), "item_id")


def keep_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter interactions to items with at least five valid ratings."""
    return interactions.keep_popular_items(project_columns(spark, data_dir))


def keep_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter interactions to users with at least five valid ratings."""
    return interactions.keep_active_users(project_columns(spark, data_dir))
