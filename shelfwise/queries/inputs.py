"""Input tables in a data directory, and derived DataFrames common to many queries.

- ``landed_reviews``: reviews by category, all string columns
- ``landed_items``: the corresponding item listings, all string columns, lists as Python literals
- ``review_lines``: a later batch of raw reviews: ``(line_id, category, raw_line)``
- ``item_lines``: a later batch of raw items, with the same schema
- ``typed_items``: a separate catalogue with numeric and array columns
- ``typed_ratings``: the ratings for that catalogue
- ``landing_plan``: the datasets to land: ``(dataset_id, category, kind, is_skipped)``
- ``embeddings``: dense vectors: ``(vec_id, embedding)``
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import cleaning, interactions, profiles, tfidf
from shelfwise.parallel import run_in_parallel
from shelfwise.schemas import META, PAIR_KEY, REVIEW
from shelfwise.scratch import checkpointed, create_scratch_dir, staged
from shelfwise.sources import files
from shelfwise.sources.frames import repartition_scan
from shelfwise.sources.json_lines import write_lines
from shelfwise.sources.lake import LANDED, Dataset, Lake
from shelfwise.sources.parquet import read_parquet

LANDED_TABLES = {REVIEW: "landed_reviews", META: "landed_items"}
LINE_TABLES = {REVIEW: "review_lines", META: "item_lines"}


@dataclass
class QueryInputs:
    """Per-query access to a data directory. Derived DataFrames are memoized per instance."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return files.join(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return read_parquet(self.spark, self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read a table and repartition it across all cores for expensive per-row work."""
        return repartition_scan(self.table(name))

    def output(self, name: str) -> str:
        """Return an output path in this query's scratch directory."""
        return files.join(self._workspace, name)

    def delivery(self, *kinds: str, compression: str = "none") -> str:
        """Export raw lines as JSONL files, one directory per kind, and return the root path."""
        source_dir = self.output("delivery")

        def export_lines(kind: str) -> None:
            write_lines(
                self.table(LINE_TABLES[kind]), files.join(source_dir, kind), compression
            )

        run_in_parallel(self.spark, export_lines, kinds)
        return source_dir

    @cached_property
    def _workspace(self) -> str:
        return create_scratch_dir(self.spark, "query")

    @cached_property
    def lake(self) -> Lake:
        """A lake initialized with only the two landed tables."""
        landed_paths = {
            Dataset(LANDED, kind): self.path(name)
            for kind, name in LANDED_TABLES.items()
        }
        return Lake(self.spark, self.output("lake"), landed_paths)

    @cached_property
    def reviews(self) -> DataFrame:
        """The landed reviews after cleaning."""
        return cleaning.clean_reviews(self.spread_table("landed_reviews"))

    @cached_property
    def ratings(self) -> DataFrame:
        """The user-item ratings from the clean reviews, materialized for reuse."""
        return staged(self.reviews.select(*PAIR_KEY, "rating"))

    @cached_property
    def items(self) -> DataFrame:
        """The landed items after cleaning."""
        return cleaning.clean_items(self.table("landed_items"))

    @cached_property
    def documents(self) -> DataFrame:
        """The tokens of each clean item row."""
        return tfidf.tokenize_items(
            cleaning.clean_items(self.spread_table("landed_items"))
        )

    @cached_property
    def item_vectors(self) -> DataFrame:
        """The TF-IDF vector of each clean item."""
        return checkpointed(tfidf.fit_transform_tfidf(self.documents))

    @cached_property
    def profiles(self) -> DataFrame:
        """The profile of every user in every category."""
        return profiles.user_profiles(self.reviews, self.item_vectors)

    @cached_property
    def current_ratings(self) -> DataFrame:
        """The latest typed rating for each user-item pair."""
        return interactions.get_latest_ratings(self.table("typed_ratings"))
