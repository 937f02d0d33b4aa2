"""Feature engineering queries that build vectors and user profiles from item text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.functions.vectors import from_ml_vector
from shelfwise.operators import cleaning, lsh, profiles, tfidf, vectors, vocabulary
from shelfwise.operators.vectors import explode_vectors
from shelfwise.plans import stages
from shelfwise.queries.inputs import QueryInputs
from shelfwise.schemas import ITEM_KEY, PAIR_KEY
from shelfwise.scratch import checkpointed


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a hashed TF-IDF vector of each item's combined text and return its weights."""
    lake = QueryInputs(spark, data_dir).lake
    stages.clean_items(lake)
    return explode_vectors(stages.item_vectors(lake))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write IDF weights per category, for vectorizing new items later."""
    lake = QueryInputs(spark, data_dir).lake
    stages.clean_items(lake)
    return tfidf.explode_idf_weights(stages.fit_idf_weights(lake))


def user_profiles_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rating-weighted profiles for a 20% user sample and return their weights."""
    lake = QueryInputs(spark, data_dir).lake
    stages.prepare_features(lake)
    return explode_vectors(stages.user_profiles(lake))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's profile as a sparse vector."""
    return QueryInputs(spark, data_dir).profiles


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the norm, projection and LSH bucket of every item vector and user profile."""
    inputs = QueryInputs(spark, data_dir)
    items = inputs.item_vectors.select(
        "category", F.lit("item"), "parent_asin", "vector"
    )
    users = inputs.profiles.select("category", F.lit("user"), "user_id", "vector")
    all_vectors = items.union(users).toDF("category", "side", "id", "vector")
    return lsh.lsh_buckets(all_vectors).drop("table")


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the terms hashed to each feature, to check the vector size and interpret features."""
    return vocabulary.count_hash_collisions(QueryInputs(spark, data_dir).documents)


def item_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's five most distinctive terms."""
    return vocabulary.extract_item_keywords(QueryInputs(spark, data_dir).documents)


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens across all normalized titles, to help choose stop words and a vector size."""
    titles = cleaning.normalize_titles(
        QueryInputs(spark, data_dir).table("typed_items")
    )
    return vocabulary.build_title_vocabulary(titles)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the combined text of each clean item row."""
    tokens = text.tokenize("combined_text").alias("tokens")
    return QueryInputs(spark, data_dir).items.select(*ITEM_KEY, tokens)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each clean item row with English stop words removed."""
    return QueryInputs(spark, data_dir).documents


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies for each item row."""
    frequencies = tfidf.compute_term_frequencies(QueryInputs(spark, data_dir).documents)
    return explode_vectors(
        frequencies.select(*ITEM_KEY, from_ml_vector("counts").alias("vector"))
    )


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF weight of each feature present in a category."""
    weights = tfidf.fit_idf(
        tfidf.compute_term_frequencies(QueryInputs(spark, data_dir).documents)
    )
    return tfidf.explode_idf_weights(weights).filter(F.col("doc_count") > 0)


def apply_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weights of each item row, before they are summed per item."""
    frequencies = checkpointed(
        tfidf.compute_term_frequencies(QueryInputs(spark, data_dir).documents)
    )
    return explode_vectors(
        tfidf.apply_idf(frequencies, checkpointed(tfidf.fit_idf(frequencies)))
    )


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the item vectors to unit L2 norm and return their weights."""
    return explode_vectors(
        vectors.l2_normalize(QueryInputs(spark, data_dir).item_vectors)
    )


def attach_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its item's vector, dropping reviews of unknown items."""
    inputs = QueryInputs(spark, data_dir)
    return profiles.attach_item_vectors(
        inputs.reviews.select(*PAIR_KEY, "rating"), inputs.item_vectors
    )


def scale_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each review's item vector by its rating to get its contribution to the user profile."""
    return vectors.scale_vectors(attach_item_vectors(spark, data_dir), "rating")


def sum_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the item vectors of each category to show its dominant features."""
    return explode_vectors(
        vectors.sum_vectors(QueryInputs(spark, data_dir).item_vectors, ["category"])
    )
