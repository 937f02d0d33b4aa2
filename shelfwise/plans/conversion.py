"""Convert JSON Lines to typed, nested Parquet and reconcile row counts against the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators import parsing
from shelfwise.parallel import run_in_parallel
from shelfwise.scratch import checkpointed
from shelfwise.sources import json_lines
from shelfwise.sources.lake import Dataset, Lake

TYPED_ROWS = Dataset("converted", "rows")
REJECTED_LINES = Dataset("converted", "rejected")


def convert_lines(
    spark: SparkSession, source: str, target: str, schema: StructType | None = None
) -> DataFrame:
    """Write lines that match the schema as typed rows and return them, read back from storage.

    Rejected lines are written unchanged to a separate dataset. The schema is inferred if omitted.
    """
    lake = Lake(spark, target)
    lines_df = json_lines.classify_lines(spark, source, schema)
    lines_df = checkpointed(parsing.drop_loaded_raw_text(lines_df))
    outputs = [
        (TYPED_ROWS, parsing.loaded_rows(lines_df)),
        (REJECTED_LINES, parsing.rejected_lines(lines_df)),
    ]
    return run_in_parallel(spark, lambda output: lake.write(*output), outputs)[0]


def reconcile_counts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compare source line counts with the rows written by ``convert_lines``, per category.

    All counts are recomputed from the files, so rows lost after the conversion show up as source
    lines that are not accounted for as loaded, rejected or blank.
    """
    lake = Lake(spark, target)
    one = F.lit(1)
    lines_df = json_lines.read_lines(spark, source).select(
        "category",
        one.alias("source_lines"),
        F.when(parsing.is_blank(), one).alias("blank_lines"),
    )
    for dataset, name in (
        (TYPED_ROWS, "loaded_rows"),
        (REJECTED_LINES, "rejected_lines"),
    ):
        stored_df = lake.read(dataset).select("category", one.alias(name))
        lines_df = lines_df.unionByName(stored_df, allowMissingColumns=True)
    count_cols = ("source_lines", "loaded_rows", "rejected_lines", "blank_lines")
    return (
        lines_df.groupBy("category")
        .agg(*(F.count(name).alias(name) for name in count_cols))
        .withColumn("difference", F.col("source_lines") - F.col("loaded_rows"))
        .withColumn("is_match", F.col("difference") == 0)
    )
