"""Tests for when packing vectors into blocks requires a shuffle."""

import pyarrow as pa
import pytest

from shelfwise.scratch import checkpointed
from shelfwise.search import blocks, tiles
from tests.builders import make_vector_table
from tests.helpers import get_physical_plan, collect_rows

ITEMS = {
    ("AB"[n % 2], f"i{n}"): {n: 1, n + 1: 2, n + 2: 3, n + 3: 4} for n in range(400)
}


@pytest.mark.parametrize(("partitions", "is_shuffled"), [(6, False), (1, True)])
def test_only_oversized_partitions_are_shuffled(
    spark, monkeypatch, partitions, is_shuffled
):
    plans = []
    monkeypatch.setattr(
        blocks, "checkpointed", lambda df: plans.append(get_physical_plan(df)) or df
    )
    vectors_df = make_vector_table(spark, ITEMS).selectExpr(
        "category", "id AS key", "id AS leader", "vector"
    )
    vectors_df = checkpointed(vectors_df.repartition(partitions, "key"))
    row_size = 4 + tiles.ROW_OVERHEAD
    category_sizes = dict.fromkeys("AB", 200 * row_size)
    (packed_df,) = blocks.pack(
        vectors_df, category_sizes, [("A", "B")], 30 * row_size, min_tasks=4
    ).values()
    block_leaders = [
        (c, pa.ipc.open_stream(b).read_all()["leader"].to_pylist())
        for c, b in collect_rows(packed_df)
    ]
    assert ["Exchange" in plan for plan in plans] == [is_shuffled]
    assert sorted(
        (category, item_id) for category, ids in block_leaders for item_id in ids
    ) == sorted(ITEMS)
    assert all(ids == sorted(ids) and len(ids) <= 45 for _, ids in block_leaders)
