"""Test similarity search with few queries and many targets."""

from shelfwise.search import blocks, neighbors, tiles
from shelfwise.search.methods import ExactSearch
from tests import brute_force
from tests.builders import make_vector_clusters, make_vector_table
from tests.helpers import assert_rows


def test_only_small_query_side_is_materialized_as_blocks(spark, monkeypatch):
    is_query_flags, original_pack = [], blocks.pack

    def spy_pack(df, *args, is_reused=True, **kwargs):
        if is_reused:
            is_query_flags.append(df.first().is_query)
        return original_pack(df, *args, is_reused=is_reused, **kwargs)

    monkeypatch.setattr(blocks, "pack", spy_pack)
    monkeypatch.setattr(tiles, "copies_too_often", lambda *_: True)
    items = make_vector_clusters("i", 20, seed=2)
    users = make_vector_clusters("u", 600, seed=1)
    input_dfs = make_vector_table(spark, items), make_vector_table(spark, users)
    actual_df = neighbors.nearest(*input_dfs, method=ExactSearch(tile_entries=900))
    assert_rows(actual_df, brute_force.top(brute_force.find_close_pairs(items, users)))
    assert is_query_flags == [True]
