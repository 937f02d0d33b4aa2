"""Streaming sessionization of reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.interactions import filter_valid_ratings
from shelfwise.operators.sessions import (
    SESSION_GAP_MS,
    SESSION_SCHEMA,
    sessionize_reviews,
)
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tables import distinct_keys
from shelfwise.scratch import staged
from shelfwise.streaming.job import BatchwiseJob


class ReviewSessions(BatchwiseJob):
    """Incrementally updates each user's sessions, merging those bridged by a late review.

    Spark's session windows would need a watermark, which drops late rows. This job stores the
    reviews instead, and recomputes only the affected time range for each user in a batch.
    """

    def __init__(
        self, spark: SparkSession, target: str, gap_ms: int = SESSION_GAP_MS
    ) -> None:
        super().__init__(spark, target)
        self.gap_ms = gap_ms
        self.reviews = self.table("reviews", lookup_by=("user_id",))
        self.sessions = self.table(
            "sessions", ("user_id", "start_ms"), lookup_by=("user_id",)
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        valid_reviews = filter_valid_ratings(source_df).filter(
            F.col("timestamp").isNotNull()
        )
        return valid_reviews.select("user_id", "parent_asin", "rating", "timestamp")

    def store(self, batch: DataFrame, version: int) -> None:
        self.reviews.commit(version, batch)
        new_intervals = self.reviews.read_change(version).select(
            "user_id",
            F.col("timestamp").alias("start_ms"),
            F.col("timestamp").alias("end_ms"),
        )
        users = distinct_keys(new_intervals, "user_id")
        stored_sessions = self.sessions.read_before(version, SESSION_SCHEMA, users)
        reopened = staged(
            lookup_join(
                stored_sessions, _get_user_time_ranges(new_intervals), ["user_id"]
            )
            .filter(
                self._in_reach("end_ms", "first") & self._in_reach("last", "start_ms")
            )
            .select(*new_intervals.columns)
        )
        affected_ranges = _get_user_time_ranges(new_intervals.union(reopened))
        affected = lookup_join(
            self.reviews.read(only=users), affected_ranges, ["user_id"]
        ).filter(F.col("timestamp").between(F.col("first"), F.col("last")))
        self.sessions.commit(
            version, sessionize_reviews(affected, self.gap_ms), cleared=reopened
        )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _in_reach(self, end: str, start: str) -> Column:
        """Check that ``start`` is at most ``gap_ms`` after ``end``, avoiding bigint overflow."""
        return F.col(start).cast("decimal(19)") - F.col(end) <= self.gap_ms


def _get_user_time_ranges(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("user_id").agg(
        F.min("start_ms").alias("first"), F.max("end_ms").alias("last")
    )
