"""Streaming jobs that clean reviews, track the latest ratings and compute daily statistics."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfwise.functions.numbers import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS, utc_date
from shelfwise.operators.cleaning import clean_reviews
from shelfwise.operators.parsing import read_interactions
from shelfwise.operators.tables import get_latest_by_key
from shelfwise.sources import files
from shelfwise.sources.parquet import read_parquet
from shelfwise.streaming.job import AggregateJob, StreamJob

LOW_RATING = 2


class CleanReviews(StreamJob):
    """Cleans landed reviews into a category-partitioned table via an exactly-once file sink."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        clean_df = clean_reviews(stream_df)
        files.write_json(
            self.spark, self._path("schema.json"), clean_df.schema.jsonValue()
        )
        sink = clean_df.writeStream.format("parquet").partitionBy("category")
        return sink.option("path", self._path("reviews"))

    def read(self) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json(self.spark, self._path("schema.json"))
        )
        return read_parquet(self.spark, self._path("reviews"), schema)

    def _path(self, name: str) -> str:
        return files.join(self.target, name)


class LatestReviews(AggregateJob):
    """Keeps the latest rating per user and item, breaking timestamp ties by highest ``line_id``."""

    keys = ("category", "user_id", "item_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        ratings_df = read_interactions(stream_df).select(
            *self.keys, "rating", "timestamp", "line_id"
        )
        return get_latest_by_key(ratings_df, self.keys, ["timestamp", "line_id"])


class DailyStats(AggregateJob):
    """Aggregates deduplicated reviews by category and UTC review date."""

    keys = ("category", "review_day")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        epoch_seconds = F.floor(F.col("timestamp") / 1000)
        reviews_df = read_interactions(stream_df.select("category", "raw_line"))
        return (
            reviews_df.filter(
                epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
            )
            # State store keys are compared as bytes, so add zero to normalise -0.0 to 0.0.
            .withColumn("rating", F.col("rating") + 0.0)
            .mapInArrow(_deduplicate_within_batch, reviews_df.schema)
            .dropDuplicates()
            .groupBy("category", utc_date(epoch_seconds).alias("review_day"))
            .agg(
                F.count("*").alias("review_count"),
                F.count_if(F.col("rating") <= LOW_RATING).alias("low_ratings"),
                F.avg("rating").alias("mean_rating"),
            )
        )


def _deduplicate_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` has no map-side step."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
