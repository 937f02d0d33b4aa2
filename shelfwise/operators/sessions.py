"""Sessionization: group each user's reviews into sessions separated by inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.skew import lookup_join

SESSION_GAP_MS = 30 * 60 * 1000

SESSION_SCHEMA = (
    "user_id string, start_ms bigint, end_ms bigint, "
    "review_count bigint, item_count bigint, mean_rating double"
)


def sessionize_reviews(ratings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Aggregate timestamped ratings into one row per session.

    A gap longer than ``gap_ms`` starts a new session. Timestamps are grouped into buckets of that
    width, so a bucket never spans two sessions. Only each user's buckets are sorted, and their
    number is bounded by the time range regardless of how many reviews the user wrote.
    """
    bucketed = ratings.withColumn(
        "slot", F.floor(F.col("timestamp").cast("decimal(19)") / gap_ms)
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_ms = F.try_subtract("first", F.lag("last").over(user_window))
    sessions = (
        bucketed.groupBy("user_id", "slot")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .withColumn(
            "opening", F.when(idle_ms <= gap_ms, None).otherwise(F.col("first"))
        )
        .select("user_id", "slot", F.max("opening").over(user_window).alias("start_ms"))
    )
    return (
        lookup_join(bucketed, sessions, ["user_id", "slot"])
        .groupBy("user_id", "start_ms")
        .agg(
            F.max("timestamp").alias("end_ms"),
            F.count("*").alias("review_count"),
            F.count_distinct("parent_asin").alias("item_count"),
            F.avg("rating").alias("mean_rating"),
        )
    )
