"""Test which matched pairs are shuffled after a similarity search."""

import pytest

from shelfwise.operators import ranking, recommend
from shelfwise.search import neighbors, tiles
from tests import brute_force
from tests.builders import make_vector_clusters, make_vector_table
from tests.helpers import assert_rows, get_physical_plan, collect_rows, table

USERS = make_vector_clusters("u", 120, seed=1)
ITEMS = make_vector_clusters("i", 90, seed=2)
PAIRS = brute_force.find_close_pairs(USERS, ITEMS)


@pytest.fixture
def sides(spark, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tiles, "copies_too_often", lambda *_: True)
    return make_vector_table(spark, USERS, "user_id"), make_vector_table(
        spark, ITEMS, "parent_asin"
    )


def find_plan_steps(df, operator, column):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if operator in line and column in line
    ]


def test_pairs_without_duplicates_skip_lookup_join(sides, monkeypatch):
    join_inputs = []
    original_join = neighbors.lookup_join
    monkeypatch.setattr(
        neighbors,
        "lookup_join",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    assert_rows(recommend.score_pairs(*sides), PAIRS)
    duplicate_counts = collect_rows(
        join_inputs[0].select("query_copies", "target_copies")
    )
    assert duplicate_counts
    assert (1, 1) not in duplicate_counts


def test_only_pairs_with_large_duplicate_groups_are_expanded_in_batches(
    spark, sides, monkeypatch
):
    batched_dfs = []
    original_expand = neighbors._unfold_crowds
    monkeypatch.setattr(neighbors, "_COPIES_PER_SALT", 7)
    monkeypatch.setattr(
        neighbors,
        "_unfold_crowds",
        lambda m: batched_dfs.append(m.pairs) or original_expand(m),
    )
    users = USERS | {
        (category, f"{user}b"): vector for (category, user), vector in USERS.items()
    }
    matches = recommend.match_profiles(
        make_vector_table(spark, users, "user_id"), sides[1]
    )
    assert_rows(
        recommend.flatten_pairs(matches), brute_force.find_close_pairs(users, ITEMS)
    )
    assert (
        min(
            map(
                max,
                collect_rows(batched_dfs[0].select("query_copies", "target_copies")),
            )
        )
        > 7
    )


def test_small_duplicate_lookup_does_not_shuffle_pairs(sides):
    recommendations_df = recommend.recommend(*sides)
    assert not find_plan_steps(
        recommendations_df, "Exchange hashpartitioning", "position"
    )
    assert_rows(recommendations_df, brute_force.top(PAIRS))


def test_ranking_few_candidates_from_large_catalogue_uses_one_shuffle(spark):
    candidates_df = spark.range(100).selectExpr("id % 10 AS user", "id AS distance")
    ranked_df = ranking.rank_candidates(
        candidates_df, ["user"], ["distance"], most_candidates=10**7
    )
    assert get_physical_plan(ranked_df).count("Exchange") == 1
    assert_rows(ranked_df, [(n % 10, n, n // 10 + 1) for n in range(100)])


def test_popularity_fallback_is_merged_in_one_shuffle(spark, monkeypatch):
    user_item_schema = "category string, user_id string, parent_asin string"
    popular_df = table(
        spark,
        [("A", "u", f"i{n}", n) for n in range(1, 30)],
        f"{user_item_schema}, position long",
    )
    monkeypatch.setattr(recommend, "popular_unseen", lambda *_: popular_df)
    content_rows = [("A", "u", "i2", 1, 0.1), ("A", "u", "i1", 2, 0.2)]
    recommendations_df = table(
        spark, content_rows, f"{user_item_schema}, rank int, distance double"
    )
    filled_df = recommend.fill_with_popular(
        recommendations_df, popular_df, popular_df, k=3
    )
    assert get_physical_plan(filled_df).count("Exchange") == 1
    fallback_row = ("A", "u", "i3", 3, None, "popular")
    assert_rows(filled_df, [*((*row, "content") for row in content_rows), fallback_row])
