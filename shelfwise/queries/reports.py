"""Exact and approximate business reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import reports, sketches
from shelfwise.queries.inputs import QueryInputs


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review statistics for each item alongside its listed rating."""
    inputs = QueryInputs(spark, data_dir)
    return reports.item_rating_summary(inputs.reviews, inputs.items)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity per user to identify high-volume, bursty or unverified accounts."""
    return reports.user_activity(QueryInputs(spark, data_dir).reviews)


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume, ratings and new users by category and month."""
    return reports.monthly_review_trend(QueryInputs(spark, data_dir).reviews)


def category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up item counts and ratings at every level of the category hierarchy."""
    inputs = QueryInputs(spark, data_dir)
    return reports.category_tree_counts(
        inputs.table("typed_items"), inputs.table("typed_ratings")
    )


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stores by catalogue size, prices and item ratings."""
    inputs = QueryInputs(spark, data_dir)
    return reports.store_scorecard(inputs.table("typed_items"), inputs.current_ratings)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and pairs by category and overall to size the rating matrix."""
    return sketches.estimate_distinct_counts(QueryInputs(spark, data_dir).reviews)


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of price, rating count and text length per category."""
    return sketches.estimate_item_quantiles(
        QueryInputs(spark, data_dir).table("landed_items")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items and users whose large share of a category's reviews would skew joins."""
    return sketches.find_heavy_hitters(QueryInputs(spark, data_dir).reviews)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user overlap for each category pair, to assess cross-category profile reuse."""
    return sketches.estimate_category_overlap(QueryInputs(spark, data_dir).reviews)
