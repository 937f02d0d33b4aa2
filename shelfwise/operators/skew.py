"""Skew-resistant joins, row numbering and medians that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName
from shelfwise.scratch import staged

BROADCAST_BYTES = 32 * 2**20

# Maximum number of narrow rows from one group to sort in a single task.
ROWS_PER_TASK = 200_000


def broadcast_if_small(
    table: DataFrame, num_rows: int, row_bytes: int = 100
) -> DataFrame:
    """Broadcast a table estimated to fit in ``BROADCAST_BYTES``, or else hint a sort-merge join."""
    return (
        F.broadcast(table)
        if num_rows * row_bytes <= BROADCAST_BYTES
        else table.hint("merge")
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys in ``facts`` can be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream step relies on the join's partitioning. An aggregation on the same
    keys before or after a plain join violates those conditions, leaving each hot key in one task.
    Null-safe equality joins on derived keys, which satisfies both conditions. As a side effect,
    null keys match each other.
    """
    aliases = {key: f"_lookup_{i}" for i, key in enumerate(keys)}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    largest_group: int,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group.

    ``largest_group`` is an upper bound on the group size. If it exceeds ``ROWS_PER_TASK``, rows are
    range-partitioned, numbered within each partition and offset by the group's row count in
    preceding partitions.
    """
    if largest_group <= ROWS_PER_TASK:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("position", F.row_number().over(group_window).cast("long"))

    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = staged(partitioned)
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .count()
        .select(*keys, "_range", (running_count - F.col("count")).alias("_shift"))
        .filter(F.col("_shift") > 0)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    # Only a partition's first group can continue from an earlier partition, so there is at most
    # one offset per partition to broadcast.
    return (
        partitioned.join(F.broadcast(offsets), [*keys, "_range"], "left")
        .withColumn("position", local_row_number + F.coalesce("_shift", F.lit(0)))
        .drop("_range", "_shift")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    For an even count, the two middle values are averaged. Values are first counted in narrow
    log-scale buckets. Only buckets that contain a middle value are sorted, so no task processes
    all the values of a large group.
    """
    bucket = F.floor(F.asinh(value) * 1000).alias("_band")
    counts = staged(
        df.filter(F.col(value).isNotNull()).groupBy(*keys, bucket, value).count()
    )
    count = F.col("count")
    preceding_count = F.col("_before")
    total = F.col("_total")
    contains_median = (2 * preceding_count <= total) & (
        2 * (preceding_count + count) >= total
    )

    group_window = Window.partitionBy(*keys)
    median_buckets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum(count).alias("count"))
        .withColumn("_total", F.sum(count).over(group_window))
        .withColumn("_before", F.sum(count).over(group_window.orderBy("_band")) - count)
        .filter(contains_median)
        .drop("count")
    )
    running_count = F.sum(count).over(Window.partitionBy(*keys, "_band").orderBy(value))
    return (
        counts.join(median_buckets, [*keys, "_band"])
        .withColumn("_before", preceding_count + running_count - count)
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )
