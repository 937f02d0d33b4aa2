"""Tests that similar-item lists are ranked only once."""

import pytest

from shelfwise.operators import recommend
from tests import brute_force
from tests.builders import make_vector_clusters, make_vector_table
from tests.helpers import assert_rows, get_physical_plan


@pytest.mark.parametrize("k", [1, 10])
def test_drops_self_matches_without_extra_shuffle(spark, k):
    items = make_vector_clusters("i", 120, seed=2)
    similar_df = recommend.find_similar_items(
        make_vector_table(spark, items, "parent_asin"), k
    )
    assert not [
        n
        for n in get_physical_plan(similar_df).splitlines()
        if "Exchange" in n and "query_id" in n
    ]
    pairs = brute_force.drop_self_pairs(brute_force.find_close_pairs(items, items))
    assert_rows(similar_df, [row for row in brute_force.top(pairs) if row[3] <= k])
