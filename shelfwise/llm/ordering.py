"""Global running totals, computed without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.columns import ColumnOrName
from shelfwise.llm.batches import offsets
from shelfwise.scratch import staged
from shelfwise.sources.frames import create_local_dataframe


def running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], size_col: str
) -> DataFrame:
    """Add ``rows_before`` and ``size_before``: the count and ``size_col`` sum of preceding rows.

    Running totals are computed within each range partition, then offset by the totals of the
    preceding partitions. The offsets take only one row per partition.
    """

    def add_local_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = total = 0
        for batch in batches:
            totals = total + offsets(batch[size_col].to_numpy())
            batch = batch.append_column(
                "rows_before", pa.array(count + np.arange(len(batch)))
            )
            yield batch.append_column("size_before", pa.array(totals[:-1]))
            count, total = count + len(batch), totals[-1]

    schema = (
        StructType([*df.schema]).add("rows_before", "long").add("size_before", "long")
    )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_totals = staged(
        sorted_df.mapInArrow(add_local_totals, schema).withColumn(
            "part", F.spark_partition_id()
        )
    )
    return local_totals.join(
        F.broadcast(partition_offsets(local_totals, size_col)), "part"
    ).select(
        *df.columns,
        (F.col("rows_before") + F.col("part_row")).alias("rows_before"),
        (F.col("size_before") + F.col("part_start")).alias("size_before"),
    )


def partition_offsets(df: DataFrame, size_col: str) -> DataFrame:
    """Return the row offset (``part_row``) and size offset (``part_start``) of each ``part``."""
    partition_stats = sorted(
        df.groupBy("part").agg(F.count("*"), F.sum(size_col)).collect()
    )
    offset_rows, count, total = [], 0, 0
    for partition_id, partition_rows, partition_size in partition_stats:
        offset_rows.append((partition_id, count, total))
        count = count + partition_rows
        total = total + partition_size
    return create_local_dataframe(
        df.sparkSession, offset_rows, "part int, part_row long, part_start long"
    )
