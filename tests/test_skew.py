"""Tests for operators on skewed input, where one key holds at least a third of the rows."""

import math
import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import (
    components,
    cores,
    interactions,
    profiles,
    sessions,
    sketches,
    skew,
)
from tests import brute_force
from tests.brute_force import group_by_prefix
from tests.builders import RATING_SCHEMA, make_vector_table
from tests.helpers import assert_rows, get_physical_plan, collect_rows, table


@pytest.fixture
def best_seller(spark, configure):
    """Lower the AQE skew thresholds and return a DataFrame with one ``item_id`` in 75% of rows."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    item_id = F.when(F.col("id") % 4 > 0, -1).otherwise(F.col("id") % 1000)
    return spark.range(80_000, numPartitions=8).withColumn(
        "item_id", item_id.cast("string")
    )


@pytest.fixture
def many_tasks(configure):
    """Simulate large tables by keeping small ones in many partitions and Arrow batches."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )


def record_calls(monkeypatch, module, name):
    """Spy on a function and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *a, **kw: calls.append(a) or original(*a, **kw)
    )
    return calls


def test_popular_items_filter_splits_skewed_partition(best_seller):
    totals_df = (
        interactions.keep_popular_items(best_seller).groupBy("item_id").agg(F.sum("id"))
    )
    assert len(totals_df.collect()) == 251
    assert "skew=true" in get_physical_plan(totals_df)


def test_profile_join_splits_skewed_partition(spark, best_seller, many_tasks):
    reviews_df = best_seller.filter("id % 10000 < 1000").selectExpr(
        "'A' AS category",
        "string(id) AS user_id",
        "item_id AS parent_asin",
        "2 AS rating",
    )
    items = {("A", str(item)): {item + 1: 1.5} for item in range(-1, 1000)}
    profiles_df = profiles.user_profiles(
        reviews_df, make_vector_table(spark, items, "parent_asin")
    )
    vector_counts = Counter(
        (*row.vector.indices, *row.vector["values"]) for row in profiles_df.collect()
    )
    assert vector_counts[0, 3.0] == 6000 and vector_counts.total() == 8000
    assert "skew=true" in get_physical_plan(profiles_df)


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)
    for size, strategy in ((10, "BroadcastHashJoin"), (10**9, "SortMergeJoin")):
        assert strategy in get_physical_plan(
            skew.lookup_join(df, skew.broadcast_if_small(df, size), ["id"])
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (key, n)
        for key, size in (("a", 3), ("hot", 900), ("z", 200))
        for n in range(size)
    ]
    df = table(spark, rows, "key string, value int")
    numbered_df = skew.add_row_numbers(df, ["key"], ["value"], largest_group=10**9)
    assert_rows(numbered_df, [(key, value, value + 1) for key, value in rows])


def test_exact_median(spark):
    rng = random.Random(1)
    rows = [(0, rng.choice([9.99, rng.uniform(9.9, 10.1)])) for _ in range(2000)]
    edge_cases = [-3.0, 0.0, 1.0, 1.0001, 1e300]
    rows += [(key, rng.choice(edge_cases)) for key in range(40) for _ in range(key)]
    df = table(spark, [*rows, (1, None), (99, None)], "key int, value double")
    expected_rows = [
        (*key, median(v for (v,) in values))
        for key, values in group_by_prefix(rows, 1).items()
    ]
    assert_rows(skew.exact_median(df, ["key"], "value"), expected_rows)


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_connected_components_of_chain_star_and_cycle(
    spark, many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    merge_calls = record_calls(monkeypatch, components, "_choose_merges")
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1400)]
    edges += [(2000, 2000), (2001, 2002), (2002, 2001)]
    labels_df = components.connected_components(
        table(spark, edges, "source int, target int").repartition(8)
    )
    assert 2 < len(merge_calls) < 10
    groups = group_by_prefix([row[::-1] for row in collect_rows(labels_df)], 1).values()
    expected_groups = {
        frozenset(group) for group in brute_force.connected_components(edges).values()
    }
    assert {frozenset(node for (node,) in group) for group in groups} == expected_groups


def test_single_pass_support_filter_differs_from_k_core(spark):
    core = [("u", "i")] * 2
    tail = [("a", "i"), ("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "z")]
    df = table(spark, core + tail, "user_id string, item_id string")
    assert_rows(interactions.filter_min_support(df, 2, 2), core + tail[:4])
    assert_rows(cores.k_core(df, 2), core)
    assert_rows(cores.k_core(df, 3), [])


def test_k_core_prunes_long_chain_across_partitions_in_few_passes(
    spark, many_tasks, monkeypatch
):
    prune_calls = record_calls(monkeypatch, cores, "_dominoes")
    core = [("u0", "i0")] * 2
    chain = [(f"u{n}", f"i{n - offset}") for n in range(1, 2000) for offset in (0, 1)]
    df = table(spark, core + chain, "user_id string, item_id string").repartition(8)
    assert_rows(cores.k_core(df, 2), core)
    assert len(prune_calls) == 1


def test_k_core_of_skewed_random_graph(spark):
    rng = random.Random(4)
    rows = [
        (str(rng.randrange(200)), str(rng.choice([0, rng.randrange(150)])))
        for _ in range(800)
    ]
    core, size = rows, None
    while size != (size := len(core)):
        user_counts, item_counts = (
            Counter(row[side] for row in core) for side in (0, 1)
        )
        core = [
            row for row in core if user_counts[row[0]] >= 3 and item_counts[row[1]] >= 3
        ]
    assert 0 < len(core) < len(rows)
    assert_rows(
        cores.k_core(table(spark, rows, "user_id string, item_id string"), 3), core
    )


def test_sessions_split_only_when_gap_is_exceeded(spark):
    timestamps = [-(2**63), -1, 9, 19, 19, 30, 2**63 - 1]
    ratings_df = table(
        spark, [("u", str(ts), 4.0, ts) for ts in timestamps], RATING_SCHEMA
    )
    singletons = [
        ("u", ts, ts, 1, 1, 4.0) for ts in (timestamps[0], 30, timestamps[-1])
    ]
    assert_rows(
        sessions.sessionize_reviews(ratings_df, gap_ms=10),
        [("u", -1, 19, 4, 3, 4.0), *singletons],
    )


@pytest.fixture
def many_reviews(spark):
    """Return reviews exceeding sketch capacity: 300,000 users, a third in both categories."""
    return spark.range(400_000, numPartitions=8).selectExpr(
        "if(id < 200000, 'A', 'B') AS category",
        "string(if(id < 200000, id, id - 100000)) AS user_id",
        "CASE WHEN id % 500 = 0 THEN '' WHEN id % 5 > 2 THEN 'hot' ELSE string(id) END parent_asin",
    )


def test_sketches_stay_accurate_at_high_cardinality(many_reviews):
    estimates = collect_rows(
        sketches.estimate_distinct_counts(many_reviews).drop("review_count")
    )
    keys = (["user_id"], ["parent_asin"], ["user_id", "parent_asin"])
    exact_counts = tuple(many_reviews.select(*key).distinct().count() for key in keys)
    assert min(estimates)[2:] == pytest.approx(exact_counts, rel=0.03)
    duplicated_df = many_reviews.union(many_reviews).repartition(3)
    assert_rows(
        sketches.estimate_distinct_counts(duplicated_df).drop("review_count"), estimates
    )
    ((*_, union_size, intersection_size),) = collect_rows(
        sketches.estimate_category_overlap(many_reviews)
    )
    assert (union_size, intersection_size) == pytest.approx(
        (300_000, 100_000), abs=6000
    )


def test_heavy_hitters_include_key_at_threshold(many_reviews):
    heavy_hitters = collect_rows(
        sketches.find_heavy_hitters(many_reviews).filter("category = 'A'")
    )
    assert {row[2]: row[3] for row in heavy_hitters} == pytest.approx(
        {"hot": 80_000, "": 400}, abs=200
    )
