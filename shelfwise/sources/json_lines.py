"""Read and write plain or compressed JSON Lines files.

A delivery is a directory with one ``category=<name>`` partition per category. For unpartitioned
files such as ``Gadgets.jsonl.gz``, the category is the file name up to the first dot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators import parsing
from shelfwise.schemas import ITEM_SCHEMA
from shelfwise.sources.frames import create_local_dataframe, repartition_scan

LINE_SCHEMA = "category string, raw_line string"
FILES_PER_BATCH = 1000


def _with_category(df: DataFrame) -> DataFrame:
    partition_category = F.regexp_extract(
        "_metadata.file_path", r"/category=([^/]+)/[^/]+$", 1
    )
    filename_category = F.substring_index("_metadata.file_name", ".", 1)
    category = F.coalesce(F.nullif(partition_category, F.lit("")), filename_category)
    return df.select(category.alias("category"), F.col("value").alias("raw_line"))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Every line of the given files or folders as ``(category, raw_line)``, blank ones too."""
    if not paths:
        return create_local_dataframe(spark, [], LINE_SCHEMA)
    return _with_category(spark.read.text(list(paths), recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the same rows as ``read_lines``, splitting a backlog across micro-batches."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_category(reader.text(directory, recursiveFileLookup=True))


def write_lines(lines_df: DataFrame, directory: str, compression: str = "none") -> None:
    """Add ``(category, raw_line)`` rows to a delivery folder as new files."""
    writer = (
        lines_df.select("category", "raw_line")
        .write.mode("append")
        .partitionBy("category")
    )
    writer.text(directory, compression=compression)


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a nested schema covering all well-formed lines, using a separate pass over the data.

    JSON field names are case-sensitive, so inference runs in an isolated, case-sensitive session.
    A table needs at least one column, so input without any fields falls back to the item key.
    """
    inference_session = spark.newSession()
    for option, value in (
        spark.conf.getAll.items() - inference_session.conf.getAll.items()
    ):
        inference_session.conf.set(option, value)
    inference_session.conf.set("spark.sql.caseSensitive", "true")
    reader = inference_session.read.options(
        recursiveFileLookup=True, mode="DROPMALFORMED"
    )
    fields = (
        reader.json(path).schema.fields if read_lines(spark, path).inputFiles() else []
    )
    return StructType(fields or [ITEM_SCHEMA["parent_asin"]])


def classify_lines(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read every line and add its ``status`` and typed fields using ``parsing.classify_lines``.

    If no schema is given, one is inferred. Fields with mixed types are then read as strings that
    hold each value's JSON text.
    """
    lines_df = repartition_scan(read_lines(spark, path))
    if schema is None:
        return parsing.classify_lines(lines_df, infer_schema(spark, path), strict=False)
    return parsing.classify_lines(lines_df, schema)


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Return a typed row, with its category, for each JSON object that matches the schema."""
    return parsing.loaded_rows(classify_lines(spark, path, schema))
