"""Tests that profiles with item counts give the search its exclusion counts without a join."""

import pytest

from shelfwise.operators import recommend
from shelfwise.operators.profiles import user_profiles
from shelfwise.queries import recommendations
from shelfwise.search.matching import VectorIndex
from tests.builders import make_vector_table, write_sample_dataset
from tests.helpers import assert_rows, get_physical_plan, collect_rows, table

QUERIES = [
    recommendations.evaluate_holdout,
    recommendations.recommend_centered,
]
ITEMS = {("A", f"i{n}"): {0: 10, 1: 1 + n} for n in range(9)}


@pytest.fixture
def tables(spark):
    rows = [("i0", 5.0), ("i0", 1.0), ("i1", None), ("i2", 0.0), ("unknown", 4.0)]
    rows = [("A", "u", *row) for row in rows] + [("A", "v", "i0", 1.0)]
    schema = "category string, user_id string, parent_asin string, rating float"
    return table(spark, rows, schema), make_vector_table(spark, ITEMS, "parent_asin")


def test_unrated_and_neutral_items_are_counted_and_excluded(tables, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    reviews, items = tables
    profiles = user_profiles(reviews, items, count_as="seen")
    expected_rows = [("u", 3, [60.0, 6.0]), ("v", 1, [10.0, 1.0])]
    assert_rows(profiles.select("user_id", "seen", "vector.values"), expected_rows)
    recommendations_df = recommend.recommend(
        profiles, items, 1, exclude=reviews, most_excluded="seen"
    )
    assert_rows(
        recommendations_df.select("user_id", "parent_asin"), [("u", "i3"), ("v", "i1")]
    )


@pytest.mark.parametrize("query", QUERIES)
def test_no_join_between_profile_aggregation_and_search(
    spark, tmp_path, monkeypatch, query
):
    plans, original_match = [], VectorIndex.match

    def spy_match(index, df):
        plans.append(get_physical_plan(df))
        return original_match(index, df)

    monkeypatch.setattr(VectorIndex, "match", spy_match)
    assert collect_rows(query(spark, write_sample_dataset(spark, tmp_path)))
    assert ["Join" in plan.split("MapInArrow")[0] for plan in plans] == [False]


def test_precomputed_exclusion_counts_avoid_extra_aggregation(tables):
    reviews, items = tables
    profiles = user_profiles(reviews, items, count_as="seen")
    recommendations_df = recommend.recommend(
        profiles, items, exclude=reviews, most_excluded="seen"
    )
    assert not [
        line
        for line in get_physical_plan(recommendations_df).splitlines()
        if "Aggregate" in line and "query_id" in line
    ]
    assert len(collect_rows(recommendations_df)) == 6 + 8
