"""Test dot products for explicit pairs and the recommendation explanations that use them."""

import re

from shelfwise.operators import recommend
from shelfwise.scratch import checkpointed
from tests.builders import make_vector_table
from tests.helpers import assert_rows, get_physical_plan, table

PAIR_SCHEMA = "category string, query_id string, target_id string"


def test_explain_does_not_join_vectors_to_item_pairs(spark):
    items = {("A", "x"): {0: 3}, ("A", "y"): {1: 4}, ("A", "new"): {0: 3, 1: 4}}
    user_item_schema = "category string, user_id string, parent_asin string"
    reviews_df = table(
        spark,
        [("A", "u", "x", 1.0), ("A", "u", "y", 1.0)],
        f"{user_item_schema}, rating double",
    )
    explanations_df = recommend.explain(
        table(spark, [("A", "u", "new")], user_item_schema),
        reviews_df,
        make_vector_table(spark, {("A", "u"): {0: 3, 1: 4}}, "user_id"),
        checkpointed(make_vector_table(spark, items, "parent_asin")),
    )
    assert not re.search(r"\bvector#", get_physical_plan(explanations_df))
    assert_rows(explanations_df, [("A", "u", "new", "y", 0.64)])
