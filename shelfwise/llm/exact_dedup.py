"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts the digests of its texts into a run. Runs are then merged in a binomial tree of
radix ``fan_in``: round ``r`` merges the runs whose numbers match after dropping ``r`` digits. A
multiway merge keeps one entry per text, holding the best id so far and the number of occurrences,
so even a heavily duplicated text is shuffled as one entry per run. Each round also partitions the
digest range ``fan_in`` times finer and merges each slice in a separate task, so merges stay the
size of one run and no root task has to hold all the data.

A document is never dropped on a digest match alone, so the tree merge runs twice. The first pass
uses only digests to rule out unique texts, which are the majority. The second pass verifies the
remaining candidates by carrying their text in the ``witness`` field: at every level, two entries
are combined only if that field matches byte for byte.
"""

import heapq
import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.batches import split_batches
from shelfwise.llm.documents import (
    WHITESPACE_PATTERN,
    doc_id,
    filter_by_decisions,
    text,
    text_hash,
)
from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.scratch import staged

FAN_IN = 16

# Target size of one merge, and the in-memory size of an entry excluding its ``witness`` text.
MERGE_BYTES = 32 * 2**20
ENTRY_BYTES = 400

# Entries are tuples of these fields. Sorting groups them by text, with the row to keep first.
_ENTRY_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "witness": pa.binary(),
        "shortness": pa.int32(),
        "has_no_id": pa.bool_(),
        "keep_id": pa.int64(),
        "keep_hash": pa.int64(),
        "keep_row": pa.int64(),
        "group_size": pa.int64(),
    }
)
_RUN_SLICE_SCHEMA = pa.schema(
    {"run": pa.int64(), "slice": pa.int64(), "entries": pa.binary()}
)


def find_duplicates(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group the texts that are identical after removing ASCII whitespace.

    For each row, return its ``doc_id``, the ``keep_id`` of the retained row, the ``group_size``, a
    ``kept`` flag, the ``text_sha256`` of its text without whitespace, and its ``text_hash``. The
    row with the most code points is kept, with ties broken by smallest id, nulls last. Exactly one
    of several identical rows is kept. Null, empty and blank texts form one group.
    """
    if fan_in < 2:
        raise ValueError(f"A merge needs at least two runs, not {fan_in}.")
    texts = documents.select(doc_id(), text())
    by_digest = staged(_group_duplicates(texts, fan_in, with_witness=False))
    candidate_ids = staged(
        by_digest.where(F.col("group_size") > 1).select("doc_id").distinct()
    )
    candidate_ids = broadcast_if_small(
        candidate_ids, candidate_ids.count(), row_bytes=32
    )
    verified = _group_duplicates(
        lookup_join(texts, candidate_ids, ["doc_id"], "left_semi"), fan_in, True
    )
    return lookup_join(by_digest, candidate_ids, ["doc_id"], "left_anti").unionByName(
        verified
    )


def drop_duplicates(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Deduplicate documents, returning the rows that ``find_duplicates`` marks as kept."""
    return filter_by_decisions(documents, find_duplicates(documents, fan_in))


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _group_duplicates(texts: DataFrame, fan_in: int, with_witness: bool) -> DataFrame:
    content = F.regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary")
    digests = texts.select(
        "doc_id",
        text_hash(),
        _digest(content).alias("digest"),
        (content if with_witness else F.lit(b"")).alias("witness"),
        F.length("text").alias("length"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = staged(digests)
    return lookup_join(
        digests, _tree_merge(digests, fan_in), ["digest", "witness"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def _tree_merge(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs down to one entry per ``(digest, witness)`` key."""
    run_bytes = F.sum(F.length("witness").cast("long") + ENTRY_BYTES).alias("bytes")
    last_run, max_run_bytes = (
        digests.groupBy("run").agg(run_bytes).agg(F.max("run"), F.max("bytes")).first()
    )
    n_runs = 1 + (last_run or 0)
    slices = fan_in * (1 + (max_run_bytes or 0) // MERGE_BYTES)

    fields = (
        "digest",
        "witness",
        -F.col("length"),
        F.isnull("doc_id"),
        "doc_id",
        "text_hash",
        "row",
    )
    entries = digests.select("run", *fields, F.lit(1)).toDF("run", *_ENTRY_SCHEMA.names)
    run_slices = entries.mapInArrow(
        partial(_sort_runs, fan_in, slices), from_arrow_schema(_RUN_SLICE_SCHEMA)
    )
    while (n_runs := -(-n_runs // fan_in)) > 1:
        slices *= min(fan_in, n_runs)
        run_slices = _merge_round(run_slices, fan_in, slices)
    return run_slices.groupBy("slice").applyInArrow(
        _merge_final_round, from_arrow_schema(_ENTRY_SCHEMA)
    )


def _sort_runs(
    fan_in: int, slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "witness"):
        for run, rows in groupby(
            sorted(zip(*batch.to_pydict().values())), itemgetter(0)
        ):
            yield _partition_run(
                _deduplicate_sorted(row[1:] for row in rows), run // fan_in, slices
            )


def _merge_round(run_slices: DataFrame, fan_in: int, slices: int) -> DataFrame:
    def merge_group(key: tuple[pa.Scalar, ...], received: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(_merge(received), key[0].as_py() // fan_in, slices)
        )

    return run_slices.groupBy("run", "slice").applyInArrow(
        merge_group, run_slices.schema
    )


def _merge_final_round(received: pa.Table) -> pa.Table:
    return pa.table(list(zip(*_merge(received))), schema=_ENTRY_SCHEMA)


def _merge(received: pa.Table) -> Iterator[tuple]:
    return _deduplicate_sorted(
        heapq.merge(*(pickle.loads(run.as_buffer()) for run in received["entries"]))
    )


def _deduplicate_sorted(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the first sorted entry per ``(digest, witness)`` key, with the group's total count."""
    for _, group in groupby(entries, itemgetter(0, 1)):
        *first_fields, count = next(group)
        yield *first_fields, count + sum(duplicate[-1] for duplicate in group)


def _partition_run(entries: Iterable[tuple], run: int, slices: int) -> pa.RecordBatch:
    """Partition sorted entries into equal digest ranges, keyed by their destination ``run``."""
    by_slice = groupby(
        entries, lambda entry: int.from_bytes(entry[0][:8]) * slices >> 64
    )
    rows = [
        {"run": run, "slice": slice_id, "entries": pickle.dumps(list(group))}
        for slice_id, group in by_slice
    ]
    return pa.RecordBatch.from_pylist(rows, _RUN_SLICE_SCHEMA)
