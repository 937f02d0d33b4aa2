"""Content-based recommendations that match user profiles to item vectors within each category.

See ``shelfwise.search.neighbors`` for the distance metric, threshold and tie-breaking rules.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import vectors
from shelfwise.operators.profiles import compute_item_weights
from shelfwise.operators.ranking import LIST_LENGTH, collect_ranked, top_k
from shelfwise.operators.skew import lookup_join, add_row_numbers
from shelfwise.operators.tables import count_by, distinct_keys
from shelfwise.operators.vectors import (
    l2_normalize,
    nonzero,
    compute_dot_products,
    tasks_for_copies,
)
from shelfwise.schemas import ITEM_KEY, PAIR_KEY, USER_KEY
from shelfwise.scratch import staged
from shelfwise.search import neighbors
from shelfwise.search.listed import listed_dots
from shelfwise.search.matching import VectorIndex, Matches, match_vectors
from shelfwise.search.methods import SearchMethod, SignatureSearch
from shelfwise.search.neighbors import EXACT_SEARCH, MAX_DISTANCE

APPROXIMATE_SEARCH = SignatureSearch()


def _rename_user_key(profiles: DataFrame) -> DataFrame:
    return profiles.withColumnRenamed("user_id", "id")


def _rename_item_key(item_vectors: DataFrame) -> DataFrame:
    return item_vectors.withColumnRenamed("parent_asin", "id")


def _rename_pair_ids(pairs: DataFrame, query: str, target: str) -> DataFrame:
    return pairs.withColumnsRenamed({"query_id": query, "target_id": target})


def match_profiles(
    profiles: DataFrame,
    item_vectors: DataFrame,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
    tag: Column | None = None,
) -> Matches:
    """Match distinct profiles and item vectors within ``max_distance``, for count-only reports."""
    return match_vectors(
        _rename_user_key(profiles),
        _rename_item_key(item_vectors),
        max_distance,
        method,
        tag=tag,
    )


def flatten_pairs(matches: Matches) -> DataFrame:
    """Expand matches into one row per user-item pair, with its ``distance``."""
    return _rename_pair_ids(neighbors.flatten_pairs(matches), "user_id", "parent_asin")


def score_pairs(
    profiles: DataFrame,
    item_vectors: DataFrame,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
) -> DataFrame:
    """Return the user-item pairs within ``max_distance``, with their ``distance``."""
    return flatten_pairs(match_profiles(profiles, item_vectors, max_distance, method))


def score_candidates(
    candidates: DataFrame, profiles: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Add ``distance`` to the candidate user-item pairs, which must be distinct.

    The distance is null if either vector is missing or zero.
    """
    # Stage the candidates so that repeated reads do not recompute their upstream shuffles.
    candidates = staged(candidates)
    unit_vectors = [l2_normalize(nonzero(df)) for df in (profiles, item_vectors)]
    tasks = tasks_for_copies(candidates, item_vectors)
    distances = compute_dot_products(
        candidates.select(*PAIR_KEY), *unit_vectors, tasks
    ).select(*PAIR_KEY, vectors.distance_from_cosine(F.col("dot")).alias("distance"))
    return lookup_join(candidates, distances, PAIR_KEY, "left")


def recommend(
    profiles: DataFrame,
    item_vectors: DataFrame,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
    exclude: DataFrame | None = None,
    most_excluded: str | None = None,
) -> DataFrame:
    """Return each user's ``k`` nearest items within ``max_distance``.

    The result includes ``rank`` and ``distance``. Pass reviews as ``exclude`` to recommend only
    items that the user has not reviewed. If the profiles were built from the same reviews and
    items, pass their ``count_as`` column as ``most_excluded`` to avoid shuffling all profiles.
    """
    index = index_items(item_vectors, max_distance, method)
    return recommend_from_index(index, profiles, k, exclude, most_excluded)


def index_items(
    item_vectors: DataFrame,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
) -> VectorIndex:
    """Build an item index that can be reused across ``recommend_from_index`` calls."""
    return VectorIndex(_rename_item_key(item_vectors), max_distance, method)


def recommend_from_index(
    index: VectorIndex,
    profiles: DataFrame,
    k: int = LIST_LENGTH,
    exclude: DataFrame | None = None,
    most_excluded: str | None = None,
) -> DataFrame:
    """Like ``recommend``, but use a prebuilt index. Only items in probed cells are shuffled."""
    if exclude is not None:
        exclude = exclude.select(*PAIR_KEY).toDF("category", "query_id", "target_id")
        # Deduplicate only if the excluded pairs still need to be counted.
        exclude = exclude if most_excluded else exclude.distinct()
    pairs = neighbors.find_nearest_in_index(
        index, _rename_user_key(profiles), k, exclude, most_excluded
    )
    return _rename_pair_ids(pairs, "user_id", "parent_asin")


def nest_recommendations(recommendations: DataFrame) -> DataFrame:
    """Collect each user's ``(item, distance)`` pairs, by rank, into ``top_10_recommendations``."""
    fields = {"item": "parent_asin", "distance": "distance"}
    return collect_ranked(recommendations, USER_KEY, fields, "top_10_recommendations")


def explode_recommendations(nested: DataFrame) -> DataFrame:
    """Return one row per recommendation, reversing ``nest_recommendations``."""
    return nested.select(*USER_KEY, F.posexplode("top_10_recommendations")).select(
        *USER_KEY,
        F.col("col.item").alias("parent_asin"),
        (F.col("pos") + 1).alias("rank"),
        "col.distance",
    )


def find_similar_items(
    item_vectors: DataFrame, k: int = LIST_LENGTH, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return each item's ``k`` nearest other items as ``similar_asin``.

    The input must have one vector per item.
    """
    pairs = neighbors.find_nearest_excluding_self(
        _rename_item_key(item_vectors), k, max_distance, has_unique_ids=True
    )
    return _rename_pair_ids(pairs, "parent_asin", "similar_asin")


def find_similar_users(
    profiles: DataFrame,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = APPROXIMATE_SEARCH,
) -> DataFrame:
    """Return each user's ``k`` nearest other users as ``similar_user``."""
    pairs = neighbors.find_nearest_excluding_self(
        _rename_user_key(profiles), k, max_distance, method
    )
    return _rename_pair_ids(pairs, "user_id", "similar_user")


def find_cold_item_audience(
    reviews: DataFrame,
    profiles: DataFrame,
    item_vectors: DataFrame,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``k`` nearest users for each cold-start item (one with no reviews)."""
    cold_items = lookup_join(
        item_vectors, distinct_keys(reviews, *ITEM_KEY), ITEM_KEY, "left_anti"
    )
    pairs = neighbors.nearest(
        _rename_item_key(cold_items), _rename_user_key(profiles), k, max_distance
    )
    return _rename_pair_ids(pairs, "parent_asin", "user_id")


def popular_unseen(
    reviews: DataFrame,
    items: DataFrame,
    k: int = LIST_LENGTH,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Return, for each user, at least the ``k`` most reviewed ``items`` they have not reviewed.

    ``position`` is the item's popularity rank within its category. A user who reviewed n items
    needs only the top n + k, so the cost scales with the review count rather than users times
    items. Pass the reviews of a subset of users as ``histories`` to limit the output to them.
    """
    catalog = distinct_keys(items, *ITEM_KEY)
    counts = staged(catalog.join(count_by(reviews, *ITEM_KEY), list(ITEM_KEY), "left"))
    order_by = [F.col("row_count").desc_nulls_last(), "parent_asin"]
    ranked_items = add_row_numbers(counts, ["category"], order_by, counts.count()).drop(
        "row_count"
    )

    seen = distinct_keys(reviews if histories is None else histories, *PAIR_KEY)
    rank_limits = seen.groupBy(*USER_KEY).agg((F.count("*") + k).alias("depth"))
    # Generate positions in chunks to avoid building one huge array for a very active user.
    chunk_size = 10_000
    chunk_end = F.least(F.col("first") + chunk_size - 1, "depth")
    positions = rank_limits.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(chunk_size)))
    ).select(*USER_KEY, F.explode(F.sequence("first", chunk_end)).alias("position"))
    candidates = lookup_join(positions, ranked_items, ["category", "position"])
    return lookup_join(candidates, seen, PAIR_KEY, "left_anti")


def fill_with_popular(
    recommendations: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Pad each user's recommendations up to ``k`` with popular unseen items.

    ``source`` labels each row as ``content`` or ``popular``.
    """
    candidates = recommendations.unionByName(
        popular_unseen(reviews, items, k), allowMissingColumns=True
    )
    order_by = [F.asc_nulls_last("listed"), "position"]
    # An item appears at most twice per user. Later steps reuse this partitioning without a shuffle.
    candidates = top_k(
        candidates.withColumnRenamed("rank", "listed"), USER_KEY, order_by, 2 * k
    )
    user_window = Window.partitionBy(*USER_KEY).orderBy(*order_by)
    item = F.struct("parent_asin")
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_position = F.array_position(F.collect_list(item).over(full_window), item)
    candidates = candidates.withColumn("first_offer", first_position).filter(
        "rank = first_offer"
    )
    source = (
        F.when(F.col("distance").isNull(), "popular")
        .otherwise("content")
        .alias("source")
    )
    return top_k(candidates, USER_KEY, order_by, k).select(
        *PAIR_KEY, "rank", "distance", source
    )


def explain(
    recommendations: DataFrame,
    reviews: DataFrame,
    profiles: DataFrame,
    item_vectors: DataFrame,
) -> DataFrame:
    """Find the reviewed item with the largest ``contribution`` to each recommendation.

    Contributions are terms of the cosine similarity. Each item pair's dot product is computed
    once, regardless of how many users share it, and vectors are not replicated per pair.
    """
    history = compute_item_weights(reviews).withColumnRenamed(
        "parent_asin", "because_of"
    )
    norms = profiles.select(*USER_KEY, vectors.norm("vector").alias("profile_norm"))
    recommended = lookup_join(recommendations.select(*PAIR_KEY), norms, USER_KEY)
    contributors = staged(lookup_join(history, recommended, USER_KEY))

    item_pair_keys = [*ITEM_KEY, "because_of"]
    pairs = contributors.select(*item_pair_keys).toDF(
        "category", "target_id", "query_id"
    )
    dot_products = listed_dots(
        pairs,
        _rename_item_key(nonzero(item_vectors)),
        _rename_item_key(l2_normalize(item_vectors)),
    )
    dot_products = _rename_pair_ids(dot_products, "because_of", "parent_asin")
    raw_contribution = F.col("weight") * F.col("dot") / F.col("profile_norm")
    contribution = F.round(raw_contribution, vectors.DISTANCE_DECIMALS)
    return (
        lookup_join(contributors, dot_products, item_pair_keys)
        .groupBy(*PAIR_KEY)
        .agg(
            F.min(F.struct(-contribution, "because_of"))["because_of"].alias(
                "because_of"
            ),
            F.max(contribution).alias("contribution"),
        )
    )
