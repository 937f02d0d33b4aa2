"""Streaming minimum-support filter."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.interactions import MIN_SUPPORT
from shelfwise.operators.parsing import read_interactions
from shelfwise.operators.skew import ROWS_PER_TASK, broadcast_if_small, lookup_join
from shelfwise.operators.tables import count_by, distinct_keys
from shelfwise.parallel import run_in_parallel
from shelfwise.scratch import staged
from shelfwise.sources.versioned import VersionedTable
from shelfwise.streaming.job import BatchwiseJob

# Keys with at least this many rows in a batch bypass the per-key shuffle to avoid skew.
HOT_KEY_THRESHOLD = 200

# Stored state up to this multiple of the batch's row count is not worth pruning with a join.
SHORT_HISTORY = 2


class MinSupport(BatchwiseJob):
    """Emits each interaction once its item, and then its user, reaches minimum support.

    Interactions pass through two stateful filters. For each key, a filter stores either an open
    marker (threshold reached) or the pending rows, so per-key state never exceeds the threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        min_item: int = MIN_SUPPORT,
        min_user: int = MIN_SUPPORT,
    ) -> None:
        super().__init__(spark, target)
        item_key = ("category", "item_id")
        user_key = ("category", "user_id")
        self.gates = {
            self.table("item_gate", item_key, lookup_by=item_key): min_item,
            self.table("user_gate", user_key, lookup_by=user_key): min_user,
        }
        self.released = self.table("released")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return read_interactions(source_df.select("category", "raw_line"))

    def store(self, batch: DataFrame, version: int) -> None:
        df, changes = staged(batch), {}
        for state, min_count in self.gates.items():
            df, changes[state] = _apply_support_threshold(state, df, version, min_count)
        changes[self.released] = df
        run_in_parallel(
            self.spark, lambda table: table.commit(version, changes[table]), changes
        )

    def read(self) -> DataFrame:
        return self.released.read()


def _apply_support_threshold(
    state: VersionedTable, batch: DataFrame, version: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to emit for this batch and the updated state for the changed keys.

    A single shuffle by key is used both to find each key's latest state and to count its rows.
    """
    counts = staged(count_by(batch, *state.keys))
    hot_keys = counts.filter(
        F.col("row_count") >= max(min_count, HOT_KEY_THRESHOLD)
    ).select(*state.keys)
    lookup = broadcast_if_small(hot_keys, hot_keys.count())
    hot_rows, cold_rows = (
        lookup_join(batch, lookup, state.keys, how) for how in ("semi", "anti")
    )
    combined = _with_stored_state(
        state, _with_open_key_markers(cold_rows, hot_keys), counts, version
    )

    per_key = Window.partitionBy(*state.keys)
    is_new = F.col("version") == version
    is_marker = F.col("is_open_mark")
    last_version = F.max(F.when(~is_new, F.col("version"))).over(per_key)
    is_needed = F.bool_or(is_new).over(per_key) & (
        is_new | (F.col("version") == last_version)
    )
    status_flags = {
        "was_open": F.bool_or(is_marker & ~is_new).over(per_key),
        "is_open": F.bool_or(is_marker).over(per_key)
        | (F.count("*").over(per_key) >= min_count),
    }
    flagged = staged(
        combined.withColumn("needed", is_needed)
        .filter("needed")
        .withColumns(status_flags)
    )
    is_open = F.col("is_open")

    supported = flagged.filter(is_open & ~is_marker).select(*batch.columns)
    pending = flagged.filter(~is_open).select(*batch.columns)
    new_open_keys = distinct_keys(
        flagged.filter(is_open & ~F.col("was_open")), *state.keys
    )
    return supported.unionByName(hot_rows), _with_open_key_markers(
        pending, new_open_keys
    )


def _with_open_key_markers(df: DataFrame, open_keys: DataFrame) -> DataFrame:
    markers = open_keys.withColumn("is_open_mark", F.lit(True))
    data_rows = df.withColumn("is_open_mark", F.lit(False))
    return data_rows.unionByName(markers, allowMissingColumns=True)


def _with_stored_state(
    state: VersionedTable, batch: DataFrame, counts: DataFrame, version: int
) -> DataFrame:
    """Union the batch with the stored state, tagging each row with its ``version``.

    The result includes all stored rows for the keys in ``counts`` and may include other keys.
    """
    batch = batch.withColumn("version", F.lit(version))
    keys = counts.select(*state.keys)
    stored = state.read_before(version, batch.schema, keys, resolve=False).select(
        *batch.columns
    )
    (batch_count,) = counts.agg(F.zeroifnull(F.sum("row_count"))).first()
    if (stored_count := stored.count()) > SHORT_HISTORY * batch_count:
        stored = staged(lookup_join(stored, keys, state.keys, "semi"))
        stored_count = stored.count()
    combined = stored.unionByName(batch)
    num_partitions = math.ceil((stored_count + batch_count) / ROWS_PER_TASK)
    if num_partitions > int(
        batch.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return combined.repartition(num_partitions, *state.keys)
    return combined
