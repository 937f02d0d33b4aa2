"""Helpers for creating small local DataFrames and repartitioning low-parallelism scans."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.sources import files

# Inputs below this size are faster to process than to shuffle.
MIN_REPARTITION_BYTES = 2**19


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame that can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its rows would be concentrated in a few tasks.

    A gzip file or a Parquet row group is read by a single task, which would also do all downstream
    parsing or tokenising. A scan that already splits well is returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # Count the files in the JVM to avoid transferring a large listing to Python.
    if len(df._jdf.inputFiles()) >= 4 * parallelism:
        return df
    paths = df.inputFiles()
    if any(path.endswith(".gz") for path in paths):
        sizes = [files.size(spark, path) for path in paths]
        is_balanced = len(paths) >= parallelism and max(sizes) * parallelism <= 2 * sum(
            sizes
        )
        return df if is_balanced else df.repartition(parallelism)
    if (
        2 * len(paths) >= parallelism
        or sum(files.size(spark, path) for path in paths) < MIN_REPARTITION_BYTES
    ):
        return df
    if not all(path.endswith(".parquet") for path in paths):
        return (
            df.repartition(parallelism)
            if 2 * df.rdd.getNumPartitions() < parallelism
            else df
        )
    if 2 * sum(files.count_row_groups(spark, path) for path in paths) >= parallelism:
        return df
    # Hashing the row index avoids the sort Spark needs for deterministic round-robin partitioning.
    return df.repartition(parallelism, "_metadata.row_index")
