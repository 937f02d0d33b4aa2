"""Test that the number of profile tasks scales with review volume while task size stays bounded."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import profiles, vectors
from tests.builders import make_vector_table
from tests.helpers import assert_rows, get_physical_plan, collect_rows, table


@pytest.mark.parametrize("users", [1500, 4000])
def test_profiles_per_task_are_bounded(spark, monkeypatch, users):
    monkeypatch.setattr(vectors, "ENTRIES_PER_TASK", 1400, raising=False)
    reviews_df = spark.range(users).selectExpr(
        "'A' AS category", "string(id) AS user_id", "'i' AS parent_asin", "2 AS rating"
    )
    items_df = make_vector_table(spark, {("A", "i"): {0: 1, 1: 2}}, "parent_asin")
    profiles_df = profiles.user_profiles(reviews_df, items_df)
    partition_counts = collect_rows(
        profiles_df.groupBy(F.spark_partition_id(), "vector.values").count()
    )
    assert {values for _, values, _ in partition_counts} == {(2.0, 4.0)}
    assert sum(count for *_, count in partition_counts) == users
    assert max(count for *_, count in partition_counts) < 150


def test_reviews_per_task_are_bounded_despite_item_skew(spark, monkeypatch):
    monkeypatch.setattr(profiles, "REVIEWS_PER_COPY", 20)
    reviews_df = spark.range(3000).selectExpr(
        "if(id % 500 = 1, NULL, 'A') AS category",
        "string(nullif(id % 2000, 7)) AS user_id",
        "concat('i', id % 2 * id % 200) AS parent_asin",
        "nullif(id % 6, 0) AS rating",
    )
    items = {
        (category, f"i{n}"): {n: 1} for n in range(190) for category in ("A", None)
    }
    items = make_vector_table(spark, items, "parent_asin")
    weighted_df = profiles.compute_weighted_vectors(reviews_df, items, 3.0, tasks=40)
    assert get_physical_plan(weighted_df).count("Exchange hashpartitioning") == 2
    assert (
        max(
            n
            for _, n in collect_rows(
                weighted_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 250
    )
    assert_rows(weighted_df, profiles.compute_weighted_vectors(reviews_df, items, 3.0))
