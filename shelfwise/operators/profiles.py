"""User profiles: each user's reviews aggregated into one vector in the item feature space."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.operators.tables import frequent_keys
from shelfwise.operators.vectors import (
    fit_codebook,
    scale_vectors,
    sum_encoded_vectors,
    sum_vectors,
    tasks_for_copies,
)
from shelfwise.schemas import ITEM_KEY, PAIR_KEY, USER_KEY
from shelfwise.scratch import staged

# Smaller weights are floating-point residue from ratings that cancel out and are treated as zero.
MIN_WEIGHT = 1e-9

# Maximum average number of reviews joined to each replica of an item vector in the salted join.
REVIEWS_PER_COPY = 2000


def attach_item_vectors(reviews: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Add each review's item ``vector``. Reviews of unknown items are dropped."""
    return lookup_join(reviews, item_vectors, ITEM_KEY)


def _sum_centered_ratings(neutral_rating: float) -> Column:
    return F.sum(F.col("rating").cast("double") - neutral_rating).alias("weight")


def compute_item_weights(reviews: DataFrame, neutral_rating: float = 0.0) -> DataFrame:
    """Compute each user-item pair's ``weight`` as the sum of ``rating - neutral_rating``."""
    return reviews.groupBy(*PAIR_KEY).agg(_sum_centered_ratings(neutral_rating))


def compute_weighted_vectors(
    reviews: DataFrame,
    item_vectors: DataFrame,
    neutral_rating: float = 0.0,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the weighted item vectors that are summed into user profiles.

    If ``tasks`` is set, reviews and vectors are joined in a single shuffle with at least that many
    partitions.
    """
    if tasks:
        weighted = _join_weights_salted(reviews, item_vectors, neutral_rating, tasks)
    else:
        weighted = attach_item_vectors(
            compute_item_weights(reviews, neutral_rating), item_vectors
        )
    return scale_vectors(weighted, "weight").select(*USER_KEY, "vector")


def _join_weights_salted(
    reviews: DataFrame, item_vectors: DataFrame, neutral_rating: float, tasks: int
) -> DataFrame:
    """Compute weights as in ``compute_item_weights`` and join them to their item vectors.

    Hot item keys are salted by user to mitigate skew.
    """
    hot_items = staged(
        frequent_keys(reviews, *ITEM_KEY, min_count=REVIEWS_PER_COPY + 1)
    )
    hot_items = broadcast_if_small(hot_items, hot_items.count())
    num_salts = F.coalesce(F.ceil(F.col("row_count") / REVIEWS_PER_COPY), F.lit(1))
    # With fewer partitions than the session setting, Spark would reshuffle both sides of the join.
    tasks = max(
        tasks, int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # It would also reshuffle if the join key types differed, even if only in nullability.
    key_dtypes = reviews.select(*ITEM_KEY).union(item_vectors.select(*ITEM_KEY)).dtypes
    key_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in key_dtypes)
    salted_key = F.struct(*ITEM_KEY, "_salt").cast(f"struct<{key_ddl}, _salt: bigint>")

    def repartition_salted(df: DataFrame, salt: Column, *columns: str) -> DataFrame:
        return (
            lookup_join(df.select(*ITEM_KEY, *columns), hot_items, ITEM_KEY, "left")
            .withColumn("_salt", salt)
            .select(salted_key.alias("_batch"), *columns)
            .repartition(tasks, "_batch")
        )

    ratings = repartition_salted(
        reviews, F.pmod(F.xxhash64("user_id"), num_salts), "user_id", "rating"
    )
    replicas = repartition_salted(
        item_vectors, F.explode(F.sequence(F.lit(0), num_salts - 1)), "vector"
    )
    weights = ratings.groupBy("_batch", "user_id").agg(
        _sum_centered_ratings(neutral_rating)
    )
    joined = weights.join(replicas.hint("merge"), "_batch")
    return joined.select("_batch.category", "user_id", "weight", "vector")


def user_profiles(
    reviews: DataFrame,
    item_vectors: DataFrame,
    neutral_rating: float = 0.0,
    count_as: str | None = None,
) -> DataFrame:
    """Compute the rating-weighted sum of reviewed item vectors for each category and user.

    By default, even a one-star rating has a positive weight. With ``neutral_rating=3``, low ratings
    have negative weights. Both inputs are sized first, so the number of tasks grows with the
    review count instead of the task size.

    ``count_as`` names an extra column with the number of known items the user reviewed, with or
    without a rating. For large inputs, item vectors are compactly encoded with a ``Codebook``.
    """
    tasks = tasks_for_copies(reviews, item_vectors)
    if count_as:
        rating = F.coalesce(F.col("rating").cast("double"), F.lit(neutral_rating))
        reviews = reviews.withColumn("rating", rating)
    if not tasks:
        weighted = compute_weighted_vectors(reviews, item_vectors, neutral_rating)
        return sum_vectors(weighted, USER_KEY, MIN_WEIGHT, count_as=count_as)
    non_null_vectors = item_vectors.filter(F.col("vector").isNotNull())
    codebook = fit_codebook(non_null_vectors)
    encoded_vectors = non_null_vectors.withColumn("vector", codebook.coded("vector"))
    weighted = _join_weights_salted(reviews, encoded_vectors, neutral_rating, tasks)
    return sum_encoded_vectors(
        weighted, USER_KEY, codebook, MIN_WEIGHT, tasks, count_as
    )
