"""Tests for batch scoring of candidate user-item pairs."""

import math

import pytest

from shelfwise.operators import recommend, vectors
from shelfwise.operators.tables import count_by
from shelfwise.schemas import PAIR_KEY
from tests.builders import make_vector_table
from tests.helpers import assert_rows, get_physical_plan, table

PAIR_SCHEMA = "category string, user_id string, parent_asin string"


def test_item_vectors_are_shuffled_once_before_collect_list(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(vectors, "ENTRIES_PER_TASK", 100)
    monkeypatch.setattr(vectors, "PARTNERS_PER_COPY", 4)
    users = {("A", f"u{n}" if n else None): {0: n + 1} for n in range(20)}
    items = {("A", f"i{n}"): {0: 1, 1: n + 1} for n in range(20)}
    expected_rows = [
        (*user, f"i{n}", round(math.sqrt(2 - 2 / math.hypot(1, n + 1)), 6))
        for count, user in enumerate(users, 1)
        for n in range(count)
    ]
    expected_rows += [("A", "u1", "unknown", None), ("A", "unknown", "i1", None)]
    schema = "category string, user_id string, parent_asin string"
    scored = recommend.score_candidates(
        table(spark, [row[:3] for row in expected_rows], schema),
        make_vector_table(spark, users, "user_id"),
        make_vector_table(spark, items, "parent_asin"),
    )
    downstream_plan = (
        get_physical_plan(scored)
        .split("ArrowEvalPython")[1]
        .split("partial_collect_list")[0]
    )
    assert "Exchange" not in downstream_plan
    assert_rows(scored, expected_rows)


def test_each_side_is_repartitioned_by_batch_once(spark):
    dot_products = vectors.compute_dot_products(
        table(spark, [("A", "u", "i")], PAIR_SCHEMA),
        make_vector_table(spark, {("A", "u"): {0: 2}}, "user_id"),
        make_vector_table(spark, {("A", "i"): {0: 3}}, "parent_asin"),
        tasks=20,
    )
    shuffles = [
        line
        for line in get_physical_plan(dot_products).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert sum("_batch" in line for line in shuffles) == 2
    assert_rows(dot_products, [("A", "u", "i", 6.0)])


def test_candidates_are_not_recomputed(spark):
    scored = recommend.score_candidates(
        count_by(table(spark, [("A", "u", "i")] * 2, PAIR_SCHEMA), *PAIR_KEY),
        make_vector_table(spark, {("A", "u"): {0: 2}}, "user_id"),
        make_vector_table(spark, {("A", "i"): {0: 3}}, "parent_asin"),
    )
    count_aggregates = [
        line
        for line in get_physical_plan(scored).splitlines()
        if "functions=[count" in line
    ]
    assert not any("parent_asin" in line for line in count_aggregates)
    assert_rows(scored, [("A", "u", "i", 2, 0.0)])


@pytest.mark.parametrize("tasks", [None, 20])
def test_joins_are_null_safe_and_keep_pairs_with_zero_or_missing_vectors(
    spark, monkeypatch, tasks
):
    monkeypatch.setattr(recommend, "tasks_for_copies", lambda *_: tasks)
    users = {
        ("A", "u"): {0: 2},
        ("A", None): {0: -1},
        (None, "u"): {1: 1},
        ("A", "zero"): {},
    }
    items = {
        ("A", "i"): {0: 3},
        ("A", None): {1: 1},
        (None, "i"): {1: 4},
        ("A", "zero"): {0: 0},
    }
    vector_dfs = make_vector_table(spark, users, "user_id"), make_vector_table(
        spark, items, "parent_asin"
    )
    expected_rows = [
        ("A", "u", "i", 3, 0.0),
        ("A", None, "i", 2, 2.0),
        ("A", "u", None, 1, 1.414214),
        (None, "u", "i", 1, 0.0),
        ("A", "zero", "i", 1, None),
        ("A", "u", "zero", 2, None),
        ("A", "", "", 1, None),
    ]
    reviews = table(
        spark, [row[:3] for row in expected_rows for _ in range(row[3])], PAIR_SCHEMA
    )
    assert_rows(
        recommend.score_candidates(count_by(reviews, *PAIR_KEY), *vector_dfs),
        expected_rows,
    )
    assert_rows(
        recommend.score_candidates(table(spark, [], PAIR_SCHEMA), *vector_dfs), []
    )
