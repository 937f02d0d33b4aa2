"""Test that each task prunes to the top k across target blocks before emitting results."""

import pytest
from pyspark.sql import functions as F

from shelfwise.search import neighbors, running, tiles
from shelfwise.search.matching import match_vectors
from shelfwise.search.methods import ExactSearch
from tests import brute_force
from tests.builders import make_vector_table
from tests.helpers import assert_rows

USERS = {("A", f"u{n}"): {0: 5, 1: 1 + n / 10} for n in range(30)}
ITEMS = {("A", f"i{n}"): {0: 5, 1: 1 + n % 7, 2 + n: 1} for n in range(200)}
SMALL_BLOCKS = ExactSearch(tile_entries=300)


@pytest.fixture
def sides(spark, monkeypatch):
    monkeypatch.setattr(tiles, "copies_too_often", lambda *_: True)
    return make_vector_table(spark, USERS), make_vector_table(spark, ITEMS)


def test_emits_one_top_k_per_query_across_target_blocks(sides):
    users_df, items_df = sides
    matches = match_vectors(
        users_df.withColumn("depth", F.lit(3)), items_df, 1.0, SMALL_BLOCKS
    )
    assert matches.pairs.count() == 3 * len(USERS)


@pytest.mark.parametrize("held_pairs", [2, 10**6])
def test_ties_across_blocks_are_broken_by_lowest_id(sides, monkeypatch, held_pairs):
    monkeypatch.setattr(running, "_HELD_PAIRS", held_pairs)
    expected = brute_force.top(brute_force.find_close_pairs(USERS, ITEMS), k=3)
    assert_rows(neighbors.nearest(*sides, k=3, method=SMALL_BLOCKS), expected)
