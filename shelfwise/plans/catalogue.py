"""Build a typed, validated and profiled catalogue from item JSON lines with an unknown schema.

<target>/converted/rows       all JSON objects, typed and nested, partitioned by category
<target>/converted/rejected   all other non-blank lines, unchanged
<target>/reports/counts       line count reconciliation per category
<target>/reports/profile      size, schema, largest main categories and null rates
<target>/prepared/titles      rows with a key and a title, plus normalised titles and tokens
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, discovery, parsing, profiling
from shelfwise.parallel import run_in_parallel
from shelfwise.plans.conversion import REJECTED_LINES, TYPED_ROWS, reconcile_counts
from shelfwise.scratch import scratch_scope
from shelfwise.sources.frames import repartition_scan
from shelfwise.sources.json_lines import read_lines
from shelfwise.sources.lake import Dataset, Lake
from shelfwise.sources.parquet import write_parquet

LINE_COUNTS = Dataset("reports", "counts")
PROFILE = Dataset("reports", "profile")
TITLES = Dataset("prepared", "titles")

_TEXT_FIELDS = ("parent_asin", "title")


def prepare_catalogue(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite all five outputs and return the titles dataset, read back from storage.

    Malformed lines do not fail the job. Raises if the outputs do not account for every source line.
    """
    lake = Lake(spark, target)
    with scratch_scope():
        parsed_df = discovery.parse_json_fields(
            repartition_scan(read_lines(spark, source))
        )
        schema = discovery.infer_typed_schema(
            parsed_df, [*_TEXT_FIELDS, "main_category"]
        )
        outputs = [
            (TYPED_ROWS, discovery.apply_schema(parsed_df, schema)),
            (REJECTED_LINES, parsing.rejected_lines(parsed_df)),
        ]
        items_df, _ = run_in_parallel(
            spark, lambda output: lake.write(*output), outputs
        )
    _validate_line_counts(lake, source)
    write_parquet(
        profiling.profile_table(items_df, watched=items_df.columns), lake.path(PROFILE)
    )
    return lake.write(TITLES, _with_titles(items_df))


def _validate_line_counts(lake: Lake, source: str) -> None:
    counts_df = write_parquet(
        reconcile_counts(lake.spark, source, lake.root), lake.path(LINE_COUNTS)
    )
    diff_df = counts_df.selectExpr(
        "category", "difference - rejected_lines - blank_lines AS lost"
    )
    if mismatches := dict(diff_df.filter("lost != 0").collect()):
        raise RuntimeError(
            f"Source lines that are neither stored, rejected nor blank: {mismatches}"
        )


def _with_titles(items_df: DataFrame) -> DataFrame:
    """Normalise titles, treating key and title as strings but preserving their stored types."""
    string_cols = (
        discovery.to_source_text(F.col(name), items_df.schema[name].dataType).alias(
            name
        )
        for name in _TEXT_FIELDS
    )
    titles_df = cleaning.normalize_titles(
        items_df.select(F.struct("*").alias("item"), *string_cols)
    )
    return titles_df.select("item.*", "title_clean", "title_tokens")
