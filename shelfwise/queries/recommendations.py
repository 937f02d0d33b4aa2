"""Similarity joins, top-ten recommendations and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.operators import (
    cleaning,
    evaluation,
    graph,
    interactions,
    ranking,
    tfidf,
)
from shelfwise.operators import recommend as content
from shelfwise.operators.profiles import user_profiles
from shelfwise.operators.tables import with_constant_category, count_by
from shelfwise.plans import chain, stages
from shelfwise.queries.inputs import QueryInputs
from shelfwise.schemas import ITEM_KEY, META, PAIR_KEY, REVIEW, USER_KEY
from shelfwise.scratch import checkpointed, staged
from shelfwise.search import neighbors
from shelfwise.search.methods import ProjectionSearch

DISTANCE_SORT_KEYS = ("distance", "parent_asin")
NEUTRAL_RATING = 3.0
CUTOFF_GRID = (0.2, 0.4, 0.6, 0.8, 1.0)
TABLE_COUNT_GRID = (1, 2, 4)
BUCKET_LENGTH_GRID = (1.0, 0.01, 0.001)


def recommend_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from the landed tables and return sampled users' stored recommendations."""
    lake = QueryInputs(spark, data_dir).lake
    stages.prepare_features(lake)
    stages.user_profiles(lake)
    return content.explode_recommendations(stages.recommendations(lake))


def recommend_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable pipeline from JSON Lines files to stored top-ten recommendations."""
    inputs = QueryInputs(spark, data_dir)
    source = inputs.delivery(REVIEW, META, compression="gzip")
    return chain.recommend_from_source(spark, source, inputs.output("lake"))


def recommend_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact ten nearest items within the cutoff, including reviewed items."""
    inputs = QueryInputs(spark, data_dir)
    return content.recommend(inputs.profiles, inputs.item_vectors)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten items from their random-projection bucket as a nested list."""
    inputs = QueryInputs(spark, data_dir)
    recs = content.recommend(
        inputs.profiles, inputs.item_vectors, method=ProjectionSearch()
    )
    return content.nest_recommendations(recs)


def _recommend_unseen_items(
    inputs: QueryInputs, neutral_rating: float = 0.0
) -> DataFrame:
    profiles = user_profiles(
        inputs.ratings, inputs.item_vectors, neutral_rating, count_as="seen"
    )
    exclusion_kwargs = {"exclude": inputs.ratings, "most_excluded": "seen"}
    return content.recommend(profiles, inputs.item_vectors, **exclusion_kwargs)


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest items, excluding those they have reviewed."""
    return _recommend_unseen_items(QueryInputs(spark, data_dir))


def recommend_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unseen items from profiles that weight ratings below three stars negatively."""
    return _recommend_unseen_items(QueryInputs(spark, data_dir), NEUTRAL_RATING)


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unseen items to every user, padding short lists with the most reviewed items."""
    inputs = QueryInputs(spark, data_dir)
    return content.fill_with_popular(
        _recommend_unseen_items(inputs), inputs.ratings, inputs.items
    )


def recommend_from_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-ten lists from typed catalogue titles alone, for users meeting minimum support."""
    inputs = QueryInputs(spark, data_dir)
    titles = with_constant_category(
        cleaning.normalize_titles(inputs.spread_table("typed_items"))
    )
    tokens = text.remove_stop_words(F.array_remove("title_tokens", "")).alias("tokens")
    item_vectors = checkpointed(
        tfidf.fit_transform_tfidf(titles.select(*ITEM_KEY, tokens))
    )
    ratings = interactions.to_interactions(inputs.table("typed_ratings"))
    # Materialize the filtered interactions, or each scan in profile building would refilter them.
    filtered = interactions.filter_min_support(ratings).select(
        "user_id", "item_id", "rating"
    )
    filtered = with_constant_category(staged(filtered))
    profiles = user_profiles(
        filtered.withColumnRenamed("item_id", "parent_asin"), item_vectors
    )
    return content.recommend(profiles, item_vectors).drop("category")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reviewed item that contributes most to each unseen-item recommendation."""
    inputs = QueryInputs(spark, data_dir)
    profiles = checkpointed(user_profiles(inputs.ratings, inputs.item_vectors))
    recs = content.recommend(profiles, inputs.item_vectors, exclude=inputs.ratings)
    return content.explain(recs, inputs.ratings, profiles, inputs.item_vectors)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user-item pairs within the distance cutoff, using an exact similarity join."""
    inputs = QueryInputs(spark, data_dir)
    return content.score_pairs(inputs.profiles, inputs.item_vectors)


def approx_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the similarity join with high recall, using each vector's top-weight features."""
    inputs = QueryInputs(spark, data_dir)
    return content.score_pairs(
        inputs.profiles, inputs.item_vectors, method=content.APPROXIMATE_SEARCH
    )


def lsh_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item pairs within the cutoff that share a random-projection bucket."""
    inputs = QueryInputs(spark, data_dir)
    return content.score_pairs(
        inputs.profiles, inputs.item_vectors, method=ProjectionSearch()
    )


def flatten_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand matches between deduplicated vectors into (user, item, distance) rows."""
    inputs = QueryInputs(spark, data_dir)
    return content.flatten_pairs(
        content.match_profiles(inputs.profiles, inputs.item_vectors)
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items within the cutoff for each user by ascending distance."""
    inputs = QueryInputs(spark, data_dir)
    pairs = content.score_pairs(inputs.profiles, inputs.item_vectors)
    ranked = ranking.rank_candidates(
        pairs, USER_KEY, DISTANCE_SORT_KEYS, inputs.item_vectors.count()
    )
    return ranked.select(*PAIR_KEY, "rank", "distance")


def score_reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewed item's distance from the user's profile to spot atypical purchases."""
    inputs = QueryInputs(spark, data_dir)
    reviewed = count_by(inputs.reviews, *PAIR_KEY).withColumnRenamed(
        "row_count", "review_count"
    )
    return content.score_candidates(reviewed, inputs.profiles, inputs.item_vectors)


def top_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most typical purchases: the reviewed items nearest their profile."""
    scored = score_reviewed_pairs(spark, data_dir).dropna(subset=["distance"])
    return ranking.top_k(scored, USER_KEY, DISTANCE_SORT_KEYS).select(
        *PAIR_KEY, "rank", "distance"
    )


def collect_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's exact top ten into one nested list, the serving format."""
    return content.nest_recommendations(recommend_exact(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten most similar other items, for "more like this" recommendations."""
    return content.find_similar_items(QueryInputs(spark, data_dir).item_vectors)


def item_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relistings and variants so that recommendations can be deduplicated by product."""
    return graph.find_variant_groups(QueryInputs(spark, data_dir).item_vectors)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to ten similar users for each user."""
    return content.find_similar_users(
        checkpointed(QueryInputs(spark, data_dir).profiles)
    )


def cold_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest users to each item without reviews, as its cold-start audience."""
    inputs = QueryInputs(spark, data_dir)
    return content.find_cold_item_audience(
        inputs.reviews, inputs.profiles, inputs.item_vectors
    )


def dense_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each 64-dimensional embedding."""
    embeddings = QueryInputs(spark, data_dir).table("embeddings")
    return neighbors.find_dense_neighbors(embeddings, dimensions=64, max_distance=1.18)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, MRR and NDCG for unseen items, holding out each user's latest item."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.evaluate_holdout(inputs.reviews, inputs.item_vectors)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user and item coverage of exact recommendations, and the share already reviewed."""
    inputs = QueryInputs(spark, data_dir)
    recs = content.recommend(
        user_profiles(inputs.ratings, inputs.item_vectors), inputs.item_vectors
    )
    return evaluation.coverage(recs, inputs.ratings, inputs.items)


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each distance cutoff retains, to help tune the threshold."""
    inputs = QueryInputs(spark, data_dir)
    sweep = evaluation.cutoff_sweep(inputs.profiles, inputs.item_vectors, CUTOFF_GRID)
    return sweep.withColumn("cutoff", F.col("cutoff").cast("decimal(2,1)"))


def lsh_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate counts and recall for each hash table count and bucket length."""
    inputs = QueryInputs(spark, data_dir)
    report = evaluation.lsh_tuning_report(
        inputs.profiles, inputs.item_vectors, TABLE_COUNT_GRID, BUCKET_LENGTH_GRID
    )
    return report.withColumn(
        "bucket_length", F.col("bucket_length").cast("decimal(4,3)")
    )
