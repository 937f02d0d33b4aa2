"""Ranking, top-k selection and ranked arrays. Sort keys must define a total order (no ties)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName, as_column
from shelfwise.operators.skew import ROWS_PER_TASK, add_row_numbers
from shelfwise.operators.tables import count_by

LIST_LENGTH = 10


def rank_candidates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    most_candidates: int,
) -> DataFrame:
    """Add a 1-based ``rank`` to every row within its group, sorted by ``order_by``.

    ``most_candidates`` is an upper bound on the rows per key. If it exceeds ``ROWS_PER_TASK``, the
    actual maximum is computed first, because range-partitioned numbering would shuffle all rows
    twice and materialize them in between.
    """
    if most_candidates > ROWS_PER_TASK:
        (most_candidates,) = (
            count_by(df, *keys).agg(F.zeroifnull(F.max("row_count"))).first()
        )
    numbered = add_row_numbers(df, keys, order_by, most_candidates)
    return numbered.withColumn("rank", F.col("position").cast("int")).drop("position")


def top_k(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` rows per key, with their ``rank``.

    Spark also applies the limit in each task before the shuffle, so hot keys are cheap.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def collect_ranked(
    ranked: DataFrame, keys: Sequence[str], fields: Mapping[str, str], output_col: str
) -> DataFrame:
    """Collect each key's top-k rows into an array of structs sorted by rank.

    ``fields`` maps struct field names to source columns.
    """
    entry = F.struct(*(F.col(column).alias(field) for field, column in fields.items()))
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("rank", entry.alias("entry")))
    )
    return ranked.groupBy(*keys).agg(sorted_entries["entry"].alias(output_col))


def take_first_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by ``order_by``, numbered in ``row_no``."""
    sort_keys = [as_column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct("*").alias("row")))
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sorted_rows["row"].alias("rows"))
        .select(F.posexplode("rows"))
        .select((F.col("pos") + 1).alias("row_no"), "col.*")
    )
