"""Parquet readers and writers."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.functions.columns import top_level_column
from shelfwise.sources import files

ROWS_PER_CHUNK = 100_000

# Entries Spark writes to a table directory: data files, partition directories and hidden metadata.
_TABLE_ENTRY_PATTERN = re.compile(
    r"part-.*\.parquet$|\w+=|_|\.spark-staging|\..*\.crc$"
)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, directory or glob. Pass a schema to skip inferring it from a footer."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), max_rows: int = 0
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    ``max_rows`` limits the rows per file; zero means no limit. To prevent data loss from a mistyped
    path, raises ``FileExistsError`` if the directory contains anything other than a Spark table.
    """
    if unexpected_entries := [
        n
        for n in files.list_names(df.sparkSession, path)
        if not _TABLE_ENTRY_PATTERN.match(n)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not part of a Spark table."
        )
    writer = df.write.options(
        maxRecordsPerFile=max_rows, partitionOverwriteMode="static"
    )
    writer.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema).select(
        *map(top_level_column, df.columns)
    )


def write_chunked(
    df: DataFrame, path: str, max_rows: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Overwrite the table at ``path`` with at most ``max_rows`` rows per file and read it back."""
    return write_parquet(df, path, max_rows=max_rows)
