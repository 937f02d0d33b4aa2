"""Approximate aggregations that scan once and shuffle mergeable sketches instead of keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.scratch import checkpointed

# Theta sketches with 2**15 entries are exact up to that many keys, with about 0.55% error beyond.
# The estimate depends only on the set of keys, not on their order or duplicates.
THETA_LG_NOM_ENTRIES = 15

PERCENTILES = (5, 25, 50, 75, 95, 99)
HEAVY_HITTER_MIN_SHARE = 0.002


def _distinct_sketch(*keys: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.theta_sketch_agg(F.xxhash64(*keys), THETA_LG_NOM_ENTRIES)


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Estimate distinct user, item and user-item pair counts, per category and overall."""
    metric_keys = {
        "user_count": ["user_id"],
        "item_count": ["parent_asin"],
        "pair_count": ["user_id", "parent_asin"],
    }
    sketches = checkpointed(
        reviews.groupBy("category").agg(
            F.count("*").alias("review_count"),
            *(
                _distinct_sketch(*columns).alias(name)
                for name, columns in metric_keys.items()
            ),
        )
    )
    overall = sketches.agg(
        F.lit("all").alias("scope"),
        F.lit("").alias("category"),
        F.zeroifnull(F.sum("review_count")).alias("review_count"),
        *(
            F.theta_union_agg(name, THETA_LG_NOM_ENTRIES).alias(name)
            for name in metric_keys
        ),
    )
    combined = overall.unionByName(sketches.withColumn("scope", F.lit("category")))
    return combined.withColumns(
        {name: F.theta_sketch_estimate(name) for name in metric_keys}
    )


def estimate_category_overlap(reviews: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of categories."""
    sketches = checkpointed(
        reviews.groupBy("category").agg(_distinct_sketch("user_id"))
    )
    later_categories = F.filter("names", lambda name: name > F.col("category_a"))
    pairs = (
        sketches.agg(F.collect_list("category").alias("names"))
        .select("names", F.explode("names").alias("category_a"))
        .select("category_a", F.explode(later_categories).alias("category_b"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", THETA_LG_NOM_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return (
        pairs.join(sketches.toDF("category_a", "users_a"), "category_a")
        .join(sketches.toDF("category_b", "users_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_users"),
            F.least(intersection_size, union_size).alias("shared_users"),
        )
    )


def estimate_item_quantiles(
    raw_items: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of price, rating count and untruncated text lengths per category."""
    measures = {
        "price": F.col("price"),
        "rating_number": F.col("rating_number"),
        "features_length": F.length("clean_features"),
        "description_length": F.length("clean_description"),
    }
    items = cleaning.clean_items(raw_items, feature_chars=None, description_chars=None)
    clean_measures = {
        name: F.nanvl(expr.cast("double"), F.lit(None))
        for name, expr in measures.items()
    }
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, [percent / 100 for percent in percentiles]).alias(
                "value"
            ),
        )
        for name in measures
    ]
    return (
        items.withColumns(clean_measures)
        .groupBy("category")
        .agg(F.array(*summaries).alias("summaries"))
        .select(
            "category", F.inline("summaries"), F.lit(list(percentiles)).alias("percent")
        )
        .select(
            "category",
            "measure",
            "value_count",
            F.inline(F.arrays_zip("percent", "value")),
        )
        .select("category", "measure", "percent", "value_count", "value")
    )


def find_heavy_hitters(
    reviews: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the items and users with at least ``min_share`` of their category's reviews.

    The frequent-items sketch overcounts by at most a fifth of ``min_share``. Every key that meets
    the threshold is therefore reported, and no key below half the threshold is.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    top_k_aggs = [
        F.struct(
            F.lit(entity).alias("side"),
            F.call_function(
                "approx_top_k", F.col(key), F.lit(k), F.lit(max_tracked)
            ).alias("top"),
        )
        for entity, key in (("item", "parent_asin"), ("user", "user_id"))
    ]
    return (
        reviews.groupBy("category")
        .agg(
            F.count("*").alias("category_reviews"), F.array(*top_k_aggs).alias("sides")
        )
        .select("category", "category_reviews", F.inline("sides"))
        .select(
            "category",
            "side",
            F.inline("top").alias("id", "review_count"),
            "category_reviews",
        )
        .filter(F.col("review_count") >= 0.75 * min_share * F.col("category_reviews"))
    )
