"""User-item interactions: support filtering, sampling, deduplication and holdout splits.

If a DataFrame has a ``category`` column, each category is processed independently. Support is the
number of rows rather than distinct pairs, so duplicates count towards it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import zero_if_null
from shelfwise.functions.numbers import is_finite
from shelfwise.functions.sampling import SAMPLE_FRACTION, SEED, in_sample
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tables import (
    count_by,
    drop_incomplete,
    frequent_keys,
    project_columns,
)
from shelfwise.scratch import staged

MIN_SUPPORT = 5


def _keys_with_category(df: DataFrame, *keys: str) -> list[str]:
    return ["category", *keys] if "category" in df.columns else list(keys)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a user, an item and a finite rating. The rating range is not checked."""
    return drop_incomplete(ratings, ["user_id", "parent_asin"]).filter(
        is_finite("rating")
    )


def to_interactions(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings as ``(user_id, item_id, rating, timestamp)``."""
    columns = _keys_with_category(
        ratings, "user_id", "parent_asin", "rating", "timestamp"
    )
    mapping = {name: name for name in columns} | {"parent_asin": "item_id"}
    return project_columns(filter_valid_ratings(ratings), mapping)


def _keep_frequent(interactions: DataFrame, key: str, min_count: int) -> DataFrame:
    keys = _keys_with_category(interactions, key)
    frequent = frequent_keys(interactions, *keys, min_count=min_count)
    return lookup_join(interactions, frequent, keys, "left_semi")


def keep_popular_items(
    interactions: DataFrame, min_count: int = MIN_SUPPORT
) -> DataFrame:
    """Keep rows for items with at least ``min_count`` interactions."""
    return _keep_frequent(interactions, "item_id", min_count)


def keep_active_users(
    interactions: DataFrame, min_count: int = MIN_SUPPORT
) -> DataFrame:
    """Keep rows for users with at least ``min_count`` interactions."""
    return _keep_frequent(interactions, "user_id", min_count)


def filter_min_support(
    interactions: DataFrame,
    min_item_count: int = MIN_SUPPORT,
    min_user_count: int = MIN_SUPPORT,
) -> DataFrame:
    """Filter by item support, then by user support, in one pass each.

    The user filter may leave items below their minimum. The input is read more than once, so
    stage it first if it is expensive to compute.
    """
    return keep_active_users(
        staged(keep_popular_items(interactions, min_item_count)), min_user_count
    )


def sweep_support_thresholds(
    interactions: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Report the counts that ``filter_min_support`` would retain per category and threshold."""
    item_keys = ["category", "item_id"]
    user_keys = ["category", "min_count", "user_id"]
    min_count = F.col("min_count")
    threshold_col = F.explode(F.lit(sorted(set(thresholds)))).alias("min_count")
    support = F.sum("row_count").alias("support")

    pair_counts = staged(count_by(interactions, "category", "user_id", "item_id"))
    item_filtered = staged(
        lookup_join(
            pair_counts, pair_counts.groupBy(*item_keys).agg(support), item_keys
        )
        .select("*", threshold_col)
        .filter(F.col("support") >= min_count)
    )
    users = (
        item_filtered.groupBy(*user_keys)
        .agg(support)
        .filter(F.col("support") >= min_count)
    )
    user_totals = users.groupBy("category", "min_count").agg(
        F.sum("support").alias("interactions"), F.count("*").alias("user_count")
    )
    item_totals = (
        lookup_join(item_filtered, users.select(*user_keys), user_keys, "left_semi")
        .groupBy(*item_keys, "min_count")
        .agg(support)
        .groupBy("category", "min_count")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.col("support") < min_count).alias("items_below"),
        )
    )
    report = (
        pair_counts.select("category")
        .distinct()
        .select("category", threshold_col)
        .join(user_totals, ["category", "min_count"], "left")
        .join(item_totals, ["category", "min_count"], "left")
    )
    return report.select("category", "min_count", *zero_if_null(*report.columns[2:]))


def sample_user_histories(
    reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Keep all reviews from a deterministic sample of users. This filter needs no shuffle."""
    return (
        reviews
        if fraction == 1
        else reviews.filter(in_sample("user_id", fraction, seed))
    )


def sample_users(
    reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the distinct IDs of the sampled users."""
    return sample_user_histories(reviews, fraction, seed).select("user_id").distinct()


def keep_user_histories(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Keep all reviews from the given users."""
    return lookup_join(
        reviews, users.select("user_id").distinct(), ["user_id"], "left_semi"
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and item, breaking ties by the highest rating.

    Null timestamps are treated as oldest. ``review_count`` is the number of valid rows for the
    pair before deduplication.
    """
    pair_keys = _keys_with_category(ratings, "user_id", "parent_asin")
    latest = F.max(F.struct("timestamp", "rating"))
    return (
        filter_valid_ratings(ratings)
        .groupBy(*pair_keys)
        .agg(
            latest["rating"].alias("rating"),
            latest["timestamp"].alias("timestamp"),
            F.count("*").alias("review_count"),
        )
    )


def select_holdout_items(reviews: DataFrame, min_items: int) -> DataFrame:
    """Select the latest reviewed item for each user with at least ``min_items`` distinct items.

    Null timestamps are treated as oldest, and ties are broken by the greatest item key.
    """
    user_keys = _keys_with_category(reviews, "user_id")
    return (
        reviews.groupBy(*user_keys)
        .agg(
            F.max(F.struct("timestamp", "parent_asin")).alias("latest"),
            F.count_distinct("parent_asin").alias("items"),
        )
        .filter(F.col("items") >= min_items)
        .select(*user_keys, "latest.parent_asin")
    )


def split_holdout(reviews: DataFrame, min_items: int) -> tuple[DataFrame, DataFrame]:
    """Return the training reviews and the holdout pairs from ``select_holdout_items``.

    All reviews of a held-out user-item pair are removed from the training set.
    """
    holdout = staged(select_holdout_items(reviews, min_items))
    return lookup_join(reviews, holdout, holdout.columns, "left_anti"), holdout
