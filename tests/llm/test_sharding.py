"""Tests for shard assignment against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import queries, sharding
from tests.brute_force import group_by_prefix
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents_of, stored_rows


def optimal_max_shard_load(rows, num_shards):
    sizes = Counter()
    for _, text, _ in rows:
        sizes[sha256(content := (text or "").encode()).digest()] += len(content) + 1
    best_loads = prefix_sums = np.cumsum(
        [0, *(sizes[digest] for digest in sorted(sizes))]
    )
    for _ in range(num_shards - 1):
        best_loads = np.array(
            [
                np.maximum(best_loads, end - prefix_sums)[: n + 1].min()
                for n, end in enumerate(prefix_sums)
            ]
        )
    return best_loads[-1]


def validate_shard_loads(assignments, rows, num_shards):
    """Assert that the assignments are valid and optimal, and return sorted shard sizes in bytes."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert_rows(
        [row[:3] for row in assignments],
        [(i, len(c) + 1, zlib.crc32(c)) for i, c in contents],
    )
    assert len({row[2:4] for row in assignments}) == len(
        {row[2] for row in assignments}
    )
    loads = []
    for (shard,), members in group_by_prefix(
        [(row[3], row[4], row[1]) for row in assignments], 1
    ).items():
        assert 0 <= shard < num_shards
        assert sorted(slot for slot, _ in members) == list(range(len(members)))
        loads.append(sum(size for _, size in members))
    assert max(loads, default=0) == optimal_max_shard_load(rows, num_shards)
    return sorted(loads)


@pytest.mark.parametrize(
    ("rows", "shards"), [(EDGE_CASE_ROWS, 40), (EDGE_CASE_ROWS, 1), ([], 3)]
)
def test_assign_shards_handles_edge_cases(spark, rows, shards):
    validate_shard_loads(
        collect_rows(sharding.assign_shards(documents_of(spark, rows), shards)),
        rows,
        shards,
    )


@pytest.mark.parametrize("copies", [0, 400])
def test_assignment_is_optimal_with_few_groups_per_cell(
    spark, configure, monkeypatch, copies
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sharding, "GROUPS_PER_CELL", 2)
    rng = random.Random(copies)
    texts = [f"{n}{'é' * rng.randrange(80)}" for n in range(800)] + [
        "copy" * 20
    ] * copies
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    loads = validate_shard_loads(
        collect_rows(sharding.assign_shards(documents_of(spark, rows), 7)), rows, 7
    )
    # The oversized group gets its own shard, which forces the preceding shard to end early.
    balanced_loads = loads[1:-1] if copies else loads
    assert len(loads) == 7 and balanced_loads[0] > 0.95 * balanced_loads[-1]


def test_assign_shards_accepts_custom_grouping_column(spark):
    rows = [
        (doc_id, "x" * doc_id, [None, "a", "b", "c"][doc_id % 4])
        for doc_id in range(40)
    ]
    assignments = collect_rows(
        sharding.assign_shards(documents_of(spark, rows), 2, F.col("source"))
    )
    assert sorted(
        shard for _, shard in {(row[0] % 4, row[3]) for row in assignments}
    ) == [0, 0, 1, 1]


def test_shard_files_are_written_in_slot_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents = documents_of(
        spark, [*EDGE_CASE_ROWS, *((n, f"t{n % 70}", "a") for n in range(200))]
    )
    sharding.write_shards(documents, str(tmp_path / "shards"), 4)
    written_rows = []
    for shard in range(4):
        paths = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            i
            for path in paths
            for i in pq.ParquetFile(path).read()["doc_id"].to_pylist()
        ]
        written_rows += [(doc_id, shard, slot) for slot, doc_id in enumerate(ids)]
    assert_rows(
        sharding.assign_shards(documents, 4).select("doc_id", "shard", "slot"),
        written_rows,
    )


def test_balanced_shards(run, data_dir):
    result = run(queries.balanced_shards)
    assert {(row[3], row[6]) for row in result} == {("bytes", None)}
    loads = validate_shard_loads(
        [(*row[:3], *row[4:6]) for row in result], stored_rows(data_dir), 16
    )
    assert len(loads) == 16
