"""Streaming jobs that ingest and upsert items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import parsing
from shelfwise.parallel import run_in_parallel
from shelfwise.plans.updates import delivered_items
from shelfwise.schemas import ITEM_KEY, ITEM_SCHEMA
from shelfwise.scratch import staged
from shelfwise.streaming.job import AggregateJob, BatchwiseJob

_COUNTS_SCHEMA = (
    "category string, source_lines bigint, loaded_rows bigint, rejected_lines bigint, "
    "blank_lines bigint"
)


class ConvertItems(BatchwiseJob):
    """Appends parsed items to a typed table, quarantines invalid lines and counts both."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.items = self.table("items", by_category=True)
        self.rejected = self.table("rejected")
        self.counts = self.table("counts")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parsing.drop_loaded_raw_text(
            parsing.classify_lines(stream_df, ITEM_SCHEMA)
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        lines_df = staged(batch_df)
        counts_df = lines_df.groupBy("category").agg(
            F.count("*").alias("source_lines"),
            parsing.count_status(parsing.LOADED).alias("loaded_rows"),
            parsing.count_status(parsing.REJECTED).alias("rejected_lines"),
            parsing.count_status(parsing.BLANK).alias("blank_lines"),
        )
        outputs = {
            self.items: parsing.loaded_rows(lines_df),
            self.rejected: parsing.rejected_lines(lines_df),
        }
        run_in_parallel(
            self.spark, lambda table: table.commit(version, outputs[table]), outputs
        )
        self.counts.commit(version, counts_df)

    def read(self) -> DataFrame:
        """Return reconciliation counts by category: source, loaded, rejected and blank lines."""
        counts_df = self.counts.read_before(self.counts.next_version(), _COUNTS_SCHEMA)
        return counts_df.groupBy("category").agg(
            *(F.sum(c).alias(c) for c in counts_df.columns[1:])
        )


class ItemUpsert(AggregateJob):
    """Upserts cleaned items, keeping the highest ``line_id`` per item in any arrival order."""

    keys = ITEM_KEY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return delivered_items(stream_df)
