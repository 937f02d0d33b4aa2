"""Pipeline stages from landed data to persisted recommendations.

Each stage reads upstream datasets from the lake, overwrites its own output and returns it as read
back from storage. If ``categories`` is given, only those are processed; the rest are unchanged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.sampling import SAMPLE_FRACTION, SEED
from shelfwise.operators import cleaning, interactions, profiles, recommend, tfidf
from shelfwise.operators.ranking import LIST_LENGTH
from shelfwise.parallel import run_in_parallel
from shelfwise.scratch import checkpointed
from shelfwise.search.methods import SearchMethod
from shelfwise.search.neighbors import MAX_DISTANCE
from shelfwise.sources.frames import repartition_scan
from shelfwise.sources.lake import (
    CLEAN_ITEMS,
    CLEAN_REVIEWS,
    IDF_WEIGHTS,
    ITEM_VECTORS,
    LANDED_ITEMS,
    LANDED_REVIEWS,
    NEW_ITEM_VECTORS,
    QUARANTINED_REVIEWS,
    RECOMMENDATIONS,
    RESTORED_ITEMS,
    USER_PROFILES,
    Lake,
)

Categories = Sequence[str] | None


def clean_reviews(
    lake: Lake, categories: Categories = None, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Cast landed reviews to typed columns and drop incomplete rows."""
    clean_df = cleaning.clean_reviews(
        repartition_scan(lake.read(LANDED_REVIEWS, categories)), null_tokens
    )
    return lake.write(CLEAN_REVIEWS, clean_df, categories)


def quarantine_reviews(lake: Lake, categories: Categories = None) -> DataFrame:
    """Write clean and quarantined reviews, and return the latter with their rejection reasons.

    Raises ``RuntimeError`` if a category's two output row counts do not sum to its landed count.
    """
    landed_df = lake.read(LANDED_REVIEWS, categories)
    outputs = [
        (
            CLEAN_REVIEWS,
            cleaning.clean_reviews(repartition_scan(landed_df)),
            categories,
        ),
        (QUARANTINED_REVIEWS, cleaning.rejected_reviews(landed_df), categories),
    ]
    clean_df, quarantined_df = run_in_parallel(
        lake.spark, lambda output: lake.write(*output), outputs
    )

    count_deltas = landed_df.select("category", F.lit(1).alias("rows"))
    for output_df in (clean_df, quarantined_df):
        count_deltas = count_deltas.union(output_df.select("category", F.lit(-1)))
    mismatches = (
        count_deltas.groupBy("category")
        .agg(F.sum("rows").alias("lost"))
        .filter("lost != 0")
    )
    if missing_counts := dict(mismatches.collect()):
        raise RuntimeError(
            f"Landed reviews that are neither clean nor quarantined: {missing_counts}"
        )
    return quarantined_df


def clean_items(
    lake: Lake,
    categories: Categories = None,
    null_tokens: Sequence[str] = (),
    json_lists: bool = False,
) -> DataFrame:
    """Cast landed items to typed columns and build their combined text.

    Set ``json_lists`` if lists were serialized as JSON, as ``plans.landing`` does, rather than as
    Python literals.
    """
    landed_df = repartition_scan(lake.read(LANDED_ITEMS, categories))
    if json_lists:
        landed_df = cleaning.join_json_lists(landed_df)
    clean_df = cleaning.clean_items(landed_df, null_tokens=null_tokens)
    return lake.write(CLEAN_ITEMS, clean_df, categories)


def migrate_legacy_items(lake: Lake, categories: Categories = None) -> DataFrame:
    """Migrate legacy all-string items to a typed schema without modifying the landed table."""
    migrated_df = cleaning.restore_items(
        repartition_scan(lake.read(LANDED_ITEMS, categories))
    )
    return lake.write(RESTORED_ITEMS, migrated_df, categories)


def _compute_term_frequencies(items: DataFrame, num_features: int) -> DataFrame:
    return tfidf.compute_term_frequencies(tfidf.tokenize_items(items), num_features)


def fit_idf_weights(
    lake: Lake, categories: Categories = None, num_features: int = tfidf.NUM_FEATURES
) -> DataFrame:
    """Fit and write IDF weights per category without vectorizing the items."""
    frequencies = _compute_term_frequencies(
        repartition_scan(lake.read(CLEAN_ITEMS, categories)), num_features
    )
    return lake.write(IDF_WEIGHTS, tfidf.fit_idf(frequencies), categories)


def item_vectors(
    lake: Lake, categories: Categories = None, num_features: int = tfidf.NUM_FEATURES
) -> DataFrame:
    """Write one TF-IDF vector per clean item, along with the fitted IDF weights."""
    items = repartition_scan(lake.read(CLEAN_ITEMS, categories))
    frequencies = checkpointed(_compute_term_frequencies(items, num_features))
    weights = lake.write(IDF_WEIGHTS, tfidf.fit_idf(frequencies), categories)
    return lake.write(ITEM_VECTORS, tfidf.vectorize(frequencies, weights), categories)


def prepare_features(lake: Lake, categories: Categories = None) -> None:
    """Write the inputs for user profiles, running the review and item branches in parallel."""

    def run_sequentially(
        branch: Sequence[Callable[[Lake, Categories], DataFrame]],
    ) -> None:
        for stage in branch:
            stage(lake, categories)

    run_in_parallel(
        lake.spark, run_sequentially, [[clean_reviews], [clean_items, item_vectors]]
    )


def vectorize_new_items(lake: Lake, new_items: DataFrame) -> DataFrame:
    """Vectorize clean items with the stored IDF weights, so existing profiles stay comparable."""
    weights = lake.read(IDF_WEIGHTS)
    (num_features,) = weights.select(F.size("idf")).first() or (tfidf.NUM_FEATURES,)
    frequencies = checkpointed(_compute_term_frequencies(new_items, num_features))
    return lake.write(NEW_ITEM_VECTORS, tfidf.vectorize(frequencies, weights))


def user_profiles(
    lake: Lake,
    categories: Categories = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a profile for each sampled user; a ``fraction`` of 1 includes all users."""
    reviews = lake.read(CLEAN_REVIEWS, categories)
    sampled_reviews = interactions.sample_user_histories(reviews, fraction, seed)
    profiles_df = profiles.user_profiles(
        sampled_reviews, lake.read(ITEM_VECTORS, categories)
    )
    return lake.write(USER_PROFILES, profiles_df, categories)


def recommendations(
    lake: Lake,
    categories: Categories = None,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = recommend.APPROXIMATE_SEARCH,
) -> DataFrame:
    """Write one row per profiled user with the list of their nearest items."""
    users, items = (
        lake.read(dataset, categories) for dataset in (USER_PROFILES, ITEM_VECTORS)
    )
    top_k_df = recommend.recommend(users, items, k, max_distance, method)
    return lake.write(
        RECOMMENDATIONS, recommend.nest_recommendations(top_k_df), categories
    )
