"""Landing stage: ingest JSON Lines as all-string Parquet so that all files share one schema.

Source files are read from ``<source>/<kind>/category=<name>/``, where kind is "review" or "meta".
"""

import logging
import time
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import discovery, parsing, profiling
from shelfwise.operators.tables import count_by
from shelfwise.parallel import run_in_parallel
from shelfwise.schemas import SCHEMA_BY_KIND
from shelfwise.scratch import checkpointed, scratch_scope
from shelfwise.sources import files
from shelfwise.sources.frames import create_local_dataframe, repartition_scan
from shelfwise.sources.json_lines import read_lines
from shelfwise.sources.lake import LANDED, Dataset, Lake, category_folder
from shelfwise.sources.parquet import ROWS_PER_CHUNK

logger = logging.getLogger(__name__)

# Lake stage for datasets landed with a column for every source field, declared or not.
ALL_FIELDS = "all_fields"

_REPORT_SCHEMA = (
    "category string, kind string, status string, filled_lines bigint, seconds double, "
    "error string, stored_rows bigint"
)


class LandingResult(NamedTuple):
    """Outcome of landing one planned dataset, including its non-blank source line count."""

    category: str
    kind: str
    status: str
    filled_lines: int = 0
    seconds: float = 0.0
    error: str | None = None


def get_source_path(source: str, kind: str, category: str) -> str:
    """Return the source directory for the given kind and category."""
    return category_folder(files.join(source, kind), category)


def list_source_categories(spark: SparkSession, source: str) -> list[str]:
    """List the categories that have a source partition of either kind."""
    paths = (files.join(source, kind) for kind in SCHEMA_BY_KIND)
    return sorted(
        {c for path in paths for c in files.partition_values(spark, path, "category")}
    )


def land(
    lake: Lake, source: str, kind: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Ingest one source kind in a single job, overwriting the given categories (default: all).

    Each line containing exactly one JSON object produces a row. Missing values stay null, and
    fields outside the declared schema are kept in ``other_fields``.
    """
    paths = [files.join(source, kind)]
    if categories is not None:
        paths = files.filter_existing_paths(
            lake.spark, [get_source_path(source, kind, c) for c in categories]
        )
    df = parsing.loaded_rows(_read_and_parse_lines(lake.spark, paths, kind))
    return lake.write(Dataset(LANDED, kind), df, categories, ROWS_PER_CHUNK)


def land_all_fields(lake: Lake, source: str, kind: str) -> DataFrame:
    """Ingest one source kind with an inferred schema, overwriting the previous output.

    Every top-level field in any line becomes a string column, named as described in
    ``functions.field_names``, and all files share that schema. The item key column is always
    present, even if no line contains it.
    """
    paths = files.filter_existing_paths(lake.spark, [files.join(source, kind)])
    with scratch_scope():
        parsed_df = discovery.parse_json_fields(
            repartition_scan(read_lines(lake.spark, *paths))
        )
        df = discovery.apply_schema(
            parsed_df, discovery.infer_string_schema(parsed_df, ["parent_asin"])
        )
        return lake.write(Dataset(ALL_FIELDS, kind), df, max_rows=ROWS_PER_CHUNK)


def _read_and_parse_lines(
    spark: SparkSession, paths: Sequence[str], kind: str
) -> DataFrame:
    return parsing.stringify_lines(
        repartition_scan(read_lines(spark, *paths)), SCHEMA_BY_KIND[kind].names
    )


def run_landing_plan(
    spark: SparkSession,
    source: str,
    target: str,
    plan_df: DataFrame,
    resume: bool = False,
) -> DataFrame:
    """Run a ``(dataset_id, category, kind, is_skipped)`` landing plan and report on each dataset.

    Categories run in parallel, and datasets within a category run in ID order. After a "failed"
    dataset, the rest of its category is marked "abandoned". Those and "skipped" datasets retain
    their existing data. With ``resume``, a dataset already fully landed from the current source
    files is marked "kept" and is not rewritten.
    """
    lake = Lake(spark, target)
    # Safe to collect: the plan has one row per dataset, regardless of dataset size.
    entries = sorted(
        plan_df.collect(), key=lambda entry: (entry.category, entry.dataset_id)
    )
    queues = [
        list(queue) for _, queue in groupby(entries, lambda entry: entry.category)
    ]
    queue_results = run_in_parallel(
        spark, lambda queue: _process_queue(lake, source, queue, resume), queues
    )
    row_counts = _count_landed_rows(lake)
    report = [
        (*r, row_counts.get((r.category, r.kind), 0))
        for results in queue_results
        for r in results
    ]
    landed_rows = F.when(F.col("status") == "landed", F.col("stored_rows")).otherwise(0)
    return (
        create_local_dataframe(spark, report, _REPORT_SCHEMA)
        .withColumn("landed_rows", landed_rows)
        .withColumn("rejected_lines", F.col("filled_lines") - F.col("landed_rows"))
        .drop("filled_lines")
    )


def _process_queue(
    lake: Lake, source: str, queue: Sequence[Row], resume: bool
) -> list[LandingResult]:
    results = []
    for entry in queue:
        category, kind = entry.category, entry.kind
        if entry.is_skipped:
            result = LandingResult(category, kind, "skipped")
        elif any(previous.status == "failed" for previous in results):
            result = LandingResult(category, kind, "abandoned")
        else:
            start_time = time.monotonic()
            try:
                result = _land_dataset(lake, source, category, kind, resume)
            except Exception as error:
                result = LandingResult(category, kind, "failed", error=str(error))
                logger.error("Could not land %s of %s: %s", kind, category, error)
            result = result._replace(seconds=time.monotonic() - start_time)
        logger.info(
            "%s of %s: %s after %.1f s", kind, category, result.status, result.seconds
        )
        results.append(result)
    return results


def _land_dataset(
    lake: Lake, source: str, category: str, kind: str, resume: bool
) -> LandingResult:
    if kind not in SCHEMA_BY_KIND:
        raise ValueError(f"There is no source of kind {kind!r}.")
    dataset = Dataset(LANDED, kind)
    path = get_source_path(source, kind, category)
    fingerprint = files.listing_digest(lake.spark, path)
    if resume and lake.finished_stamp(dataset, category) == fingerprint:
        return LandingResult(category, kind, "kept")
    # Read the source only once: gzip is not splittable, so each file is scanned by a single task.
    lines_df = _read_and_parse_lines(
        lake.spark, files.filter_existing_paths(lake.spark, [path]), kind
    )
    lines_df = checkpointed(parsing.drop_loaded_raw_text(lines_df))
    total_lines, blank_lines = lines_df.agg(
        F.count("*"), parsing.count_status(parsing.BLANK)
    ).first()
    if total_lines == 0:
        raise FileNotFoundError(f"There are no source lines in {path}.")
    lake.write(dataset, parsing.loaded_rows(lines_df), [category], ROWS_PER_CHUNK)
    lake.mark_finished(dataset, category, fingerprint)
    return LandingResult(category, kind, "landed", total_lines - blank_lines)


def _count_landed_rows(lake: Lake) -> dict[tuple[str, str], int]:
    """Count the stored rows for each landed category and kind."""
    kinds = [kind for kind in SCHEMA_BY_KIND if lake.categories(Dataset(LANDED, kind))]
    return {
        (row.category, kind): row.row_count
        for kind in kinds
        for row in count_by(lake.read(Dataset(LANDED, kind)), "category").collect()
    }


def preview_landed(lake: Lake, n: int = profiling.PREVIEW_ROWS) -> DataFrame:
    """Return ``n`` arbitrary rows of each landed dataset as JSON, reading only its first files.

    Unreadable datasets are logged and skipped.
    """

    def preview_partition(partition: tuple[str, str]) -> list[tuple]:
        kind, category = partition
        try:
            df = profiling.preview(lake.read(Dataset(LANDED, kind), [category]), n)
            records = df.select(
                F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
            ).collect()
        except Exception as error:
            logger.error("Could not read %s of %s: %s", kind, category, error)
            return []
        return [
            (kind, category, row_no, record)
            for row_no, (record,) in enumerate(records, 1)
        ]

    partitions = []
    for kind in SCHEMA_BY_KIND:
        try:
            partitions += [
                (kind, category) for category in lake.categories(Dataset(LANDED, kind))
            ]
        except Exception as error:
            logger.error("Could not read the categories of %s: %s", kind, error)
    rows = [
        row
        for preview in run_in_parallel(lake.spark, preview_partition, partitions)
        for row in preview
    ]
    return create_local_dataframe(
        lake.spark, rows, "kind string, category string, row_no int, record string"
    )
