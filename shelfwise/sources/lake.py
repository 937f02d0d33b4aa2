"""A data lake of Parquet datasets organised by stage, kind and category.

    <root>/<stage>/<kind>/category=<name>/part-*.parquet

The root can be any path or URI that Spark supports, such as ``s3a://bucket/lake``.
"""

import re
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.columns import top_level_column
from shelfwise.schemas import META, REVIEW
from shelfwise.sources import files
from shelfwise.sources.frames import create_local_dataframe
from shelfwise.sources.parquet import read_parquet, write_parquet

SCHEMA_FILE = "_schema.json"
FINISHED_FILE = "_finished.json"

# Categories are written concurrently and share their dataset's schema file.
_SCHEMA_LOCK = threading.Lock()


class Dataset(NamedTuple):
    """Identifier of a table in the lake."""

    stage: str
    kind: str


LANDED = "landed"
LANDED_REVIEWS = Dataset(LANDED, REVIEW)
LANDED_ITEMS = Dataset(LANDED, META)
CLEAN_REVIEWS = Dataset("clean", REVIEW)
CLEAN_ITEMS = Dataset("clean", META)
QUARANTINED_REVIEWS = Dataset("quarantine", REVIEW)
RESTORED_ITEMS = Dataset("restored", META)
IDF_WEIGHTS = Dataset("features", "idf")
ITEM_VECTORS = Dataset("features", "items")
NEW_ITEM_VECTORS = Dataset("features", "new_items")
USER_PROFILES = Dataset("features", "users")
RECOMMENDATIONS = Dataset("serving", "recommendations")


def category_folder(directory: str, category: str) -> str:
    """Return a category's partition path, validating the name to prevent path traversal."""
    if not re.fullmatch(r"[\w-]+", category):
        raise ValueError(
            f"{category!r} is not a category: use letters, digits, '_' and '-'."
        )
    return files.join(directory, f"category={category}")


@dataclass(frozen=True)
class Lake:
    """Reads and writes the datasets under a root path.

    ``external`` maps datasets to Parquet tables outside the lake, so jobs can read existing data
    without copying it. External tables must have a ``category`` column.
    """

    spark: SparkSession
    root: str
    external: Mapping[Dataset, str] = field(default_factory=dict)

    def path(self, dataset: Dataset, category: str | None = None) -> str:
        """Return the path of a dataset or one of its category partitions."""
        base_path = files.join(self.root, *dataset)
        return base_path if category is None else category_folder(base_path, category)

    def categories(self, dataset: Dataset) -> list[str]:
        """Return the sorted names of the stored categories."""
        if dataset in self.external:
            categories_df = self.read(dataset).select("category").distinct()
            return sorted(row.category for row in categories_df.collect())
        return files.partition_values(self.spark, self.path(dataset), "category")

    def read(
        self, dataset: Dataset, categories: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a dataset, or only the given categories without listing other partitions."""
        if dataset in self.external:
            df = read_parquet(self.spark, self.external[dataset])
            return (
                df
                if categories is None
                else df.filter(F.col("category").isin(*categories))
            )
        base_path = self.path(dataset)
        schema = self._schema(dataset)
        requested_paths = (
            [base_path]
            if categories is None
            else [self.path(dataset, c) for c in categories]
        )
        existing_paths = files.filter_existing_paths(self.spark, requested_paths)
        if not existing_paths:
            return create_local_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*existing_paths)
        )
        return df.select(*map(top_level_column, schema.names))

    def write(
        self,
        dataset: Dataset,
        df: DataFrame,
        categories: Sequence[str] | None = None,
        max_rows: int = 0,
    ) -> DataFrame:
        """Overwrite a whole dataset, or only the given categories, and return the written data.

        The given categories are replaced only after all their files are written, so a failed job
        leaves them unchanged. ``max_rows`` limits the rows per file; zero means no limit.
        """
        if dataset in self.external:
            raise ValueError(f"{dataset} lies outside the lake and is read-only.")
        if categories is None:
            write_parquet(df, self.path(dataset), ["category"], max_rows)
        else:
            self._replace_categories(dataset, df, categories, max_rows)
        self._record_schema(dataset, df.schema)
        return self.read(dataset, categories)

    def mark_finished(self, dataset: Dataset, category: str, stamp: str) -> None:
        """Write a completion marker for a category. Overwriting the category deletes the marker."""
        marker_path = files.join(self.path(dataset, category), FINISHED_FILE)
        files.write_json(self.spark, marker_path, {"stamp": stamp})

    def finished_stamp(self, dataset: Dataset, category: str) -> str | None:
        """Return the stamp in a category's completion marker, or ``None`` if there is none."""
        marker_path = files.join(self.path(dataset, category), FINISHED_FILE)
        return (files.read_json(self.spark, marker_path) or {}).get("stamp")

    def _replace_categories(
        self, dataset: Dataset, df: DataFrame, categories: Sequence[str], max_rows: int
    ) -> None:
        partition_paths = [self.path(dataset, category) for category in categories]
        previous_digests = {
            path: files.listing_digest(self.spark, path) for path in partition_paths
        }
        filtered_df = df.filter(F.col("category").isin(*categories))
        writer = filtered_df.write.options(
            maxRecordsPerFile=max_rows, partitionOverwriteMode="dynamic"
        )
        writer.mode("overwrite").partitionBy("category").parquet(self.path(dataset))
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        for path, digest in previous_digests.items():
            if files.listing_digest(self.spark, path) == digest:
                write_parquet(
                    create_local_dataframe(self.spark, [], df.schema).drop("category"),
                    path,
                )

    def _schema(self, dataset: Dataset) -> StructType:
        schema_json = files.read_json(
            self.spark, files.join(self.path(dataset), SCHEMA_FILE)
        )
        if schema_json is None:
            return read_parquet(self.spark, self.path(dataset)).schema
        return StructType.fromJson(schema_json)

    def _record_schema(self, dataset: Dataset, schema: StructType) -> None:
        """Store the schema alongside the data so that empty datasets remain readable."""
        path = files.join(self.path(dataset), SCHEMA_FILE)
        with _SCHEMA_LOCK:
            if files.read_json(self.spark, path) != schema.jsonValue():
                files.write_json(self.spark, path, schema.jsonValue())


def read_category(
    spark: SparkSession, root: str, stage: str, kind: str, category: str
) -> DataFrame:
    """Read one category of a stored dataset. The result is empty if the category is missing."""
    return Lake(spark, root).read(Dataset(stage, kind), [category])
