"""Test similarity search against brute force, with tiles small enough to exercise every split."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import skew
from shelfwise.search import neighbors, tiles
from shelfwise.search.matching import VectorIndex, match_vectors
from shelfwise.search.methods import (
    CentroidSearch,
    ExactSearch,
    ProjectionSearch,
    SignatureSearch,
)
from tests import brute_force
from tests.builders import make_vector_clusters, make_vector_table
from tests.helpers import assert_rows, collect_rows, table

USERS = make_vector_clusters("u", 240, seed=1)
ITEMS = make_vector_clusters("i", 180, seed=2)
PAIRS = brute_force.find_close_pairs(USERS, ITEMS)


@pytest.fixture
def sides(spark):
    return make_vector_table(spark, USERS), make_vector_table(spark, ITEMS)


@pytest.fixture(params=[150, 3000])
def small_tiles(request):
    """Return a tile size that either salts one cell into many blocks or combines a few cells."""
    return request.param


@pytest.mark.parametrize("cutoff", [0.5, 1.0, 1.35])
def test_exact_join_matches_brute_force(sides, small_tiles, cutoff, monkeypatch):
    monkeypatch.setattr(neighbors, "_COPIES_PER_SALT", 7)
    actual_df = neighbors.similarity_join(
        *sides, cutoff, ExactSearch(tile_entries=small_tiles)
    )
    assert_rows(actual_df, brute_force.find_close_pairs(USERS, ITEMS, cutoff))


def test_signature_join_is_independent_of_tiling_and_partitioning(sides):
    def get_signature(vector):
        return set(sorted(vector, key=vector.get)[-3:])

    expected = [
        p
        for p in PAIRS
        if get_signature(USERS[p[:2]]) & get_signature(ITEMS[p[0], p[2]])
    ]
    assert len(PAIRS) / 2 < len(expected) < len(PAIRS)
    for tile_entries, num_partitions in ((100, 7), (2000, 1), (10**7, 3)):
        method = SignatureSearch(effort=3, tile_entries=tile_entries)
        repartitioned_dfs = (df.repartition(num_partitions) for df in sides)
        assert_rows(
            neighbors.similarity_join(*repartitioned_dfs, method=method), expected
        )


def test_signature_join_has_high_recall(sides):
    actual = collect_rows(neighbors.similarity_join(*sides, method=SignatureSearch()))
    assert set(actual) <= set(PAIRS)
    assert len(set(actual)) == len(actual) >= 0.95 * len(PAIRS)


def test_nearest_handles_many_exclusions_within_duplicate_group(
    spark, sides, small_tiles, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(neighbors, "_LONGEST_SHORTLIST", 12)
    exclusion_counts = {user: i % 40 for i, user in enumerate(USERS)}
    excluded_pairs = {
        row[:3]
        for row in brute_force.top(PAIRS, k=40)
        if row[3] <= exclusion_counts[row[:2]]
    }
    exclude_df = table(
        spark,
        sorted(excluded_pairs),
        "category string, query_id string, target_id string",
    )
    method = ExactSearch(tile_entries=small_tiles)
    actual_df = neighbors.nearest(*sides, 5, method=method, exclude=exclude_df)
    assert_rows(actual_df, brute_force.top(PAIRS, k=5, skip=excluded_pairs))


def test_skewed_cell_is_split_into_bounded_tiles_of_compatible_bands(spark):
    vectors_df = spark.range(8000).select(
        F.lit("A").alias("category"),
        (F.col("id") < 4000).alias("is_query"),
        F.col("id").alias("key"),
        F.expr("named_struct('indices', array(1, 2, 3, 4))").alias("vector"),
        F.array(F.col("id") % tiles.BANDS).alias("cells"),
    )
    tile_groups = tiles.tile(vectors_df, {"A": 160_000}, tile_entries=5000).groupBy(
        *tiles.TILE_KEY
    )
    tile_sizes = [
        row[-2:]
        for row in collect_rows(tile_groups.agg(F.count_if("is_query"), F.count("*")))
    ]
    assert max(num_rows for _, num_rows in tile_sizes) < 1.3 * 2 * 250
    assert (
        0.55
        < sum(
            num_queries * (num_rows - num_queries)
            for num_queries, num_rows in tile_sizes
        )
        / 4000**2
        < 0.6
    )


def test_index_is_reusable_across_searches(sides):
    index = VectorIndex(sides[1], 1.0, ExactSearch(tile_entries=500))
    for category in "AB":
        actual_df = neighbors.find_nearest_in_index(
            index, sides[0].filter(F.col("category") == category)
        )
        assert_rows(
            actual_df, brute_force.top([pair for pair in PAIRS if pair[0] == category])
        )


def test_neighbors_include_duplicates_but_exclude_self(sides):
    expected = brute_force.top(
        brute_force.drop_self_pairs(brute_force.find_close_pairs(ITEMS, ITEMS)), k=3
    )
    assert_rows(
        neighbors.find_nearest_excluding_self(sides[1].repartition(5), k=3), expected
    )


def test_duplicate_vectors_are_scored_once(spark):
    duplicates_df = make_vector_table(
        spark, {("A", f"u{n}"): {1: 0.1 * n, 2: 0.7 * n} for n in range(1, 500)}
    )
    pairs_df = match_vectors(duplicates_df, duplicates_df, 1.0, ExactSearch()).pairs
    assert collect_rows(
        pairs_df.select("query_copies", "target_copies", "distance")
    ) == [(499, 499, 0.0)]


def test_distance_cutoff_is_exclusive_after_rounding(spark):
    user_df = make_vector_table(spark, {("A", "u"): {0: 1}})
    items = {
        ("A", "on"): {0: 1 + 1e-8, 1: 3**0.5},
        ("A", "in"): {0: 1.00001, 1: 3**0.5},
    }
    actual_df = neighbors.similarity_join(
        user_df, make_vector_table(spark, items | {("B", "away"): {0: 1}})
    )
    assert collect_rows(actual_df) == [("A", "u", "in", 0.999996)]
    with pytest.raises(ValueError, match="cut-off"):
        neighbors.similarity_join(user_df, user_df, max_distance=1.5)


def test_projection_search_unions_matches_across_hash_tables(sides):
    projections = [
        [brute_force.project_vectors(side, t) for side in (USERS, ITEMS)]
        for t in range(3)
    ]
    expected = [
        pair
        for pair in PAIRS
        if any(
            u[pair[:2]] // 0.004 == i[pair[0], pair[2]] // 0.004 for u, i in projections
        )
    ]
    assert len(expected) < len(PAIRS)
    assert_rows(
        neighbors.similarity_join(*sides, method=ProjectionSearch(0.004, 3)), expected
    )


def test_dense_cluster_is_connected_by_few_edges(spark):
    cluster = {("A", f"i{n}"): {0: 10, n: 1} for n in range(1, 1500)}
    edges = collect_rows(
        neighbors.build_spanning_edges(make_vector_table(spark, cluster), 0.6)
    )
    assert len(
        brute_force.connected_components(edge[1:] for edge in edges)["i1"]
    ) == len(cluster)
    assert len(edges) < len(cluster) ** 2 / 4


def test_dense_search_with_few_probes_has_high_recall_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((60, 16)).repeat(15, axis=0) + rng.normal(
        0, 0.5, (900, 16)
    )
    invalid_embeddings = [
        None,
        [1.0] * 15,
        [0.0] * 16,
        [None] + [1.0] * 15,
        [np.nan] * 16,
        [np.inf] * 16,
    ]
    rows = list(enumerate([*points.tolist(), *invalid_embeddings]))
    embeddings_df = table(spark, rows, "vec_id bigint, embedding array<double>")
    vectors = {
        ("all", vec_id): dict(enumerate(point)) for vec_id, point in enumerate(points)
    }
    pairs = brute_force.drop_self_pairs(brute_force.find_close_pairs(vectors, vectors))
    ground_truth = {row[1:3] for row in brute_force.top(pairs)}

    def run_search(df, **tile_options):
        method = CentroidSearch(centres=60, probes=4, **tile_options)
        return collect_rows(
            neighbors.find_dense_neighbors(df, 16, max_distance=1.0, method=method)
        )

    actual = run_search(embeddings_df)
    assert {("all", a, b, distance) for a, b, _, distance in actual} <= set(pairs)
    assert (
        0.9 <= len(ground_truth & {row[:2] for row in actual}) / len(ground_truth) < 1
    )
    assert_rows(run_search(embeddings_df.repartition(7), tile_entries=400), actual)
    assert run_search(embeddings_df.filter("vec_id >= 900")) == []


def make_unclustered_case(spark, num_vectors, k):
    """Return random embeddings and their exact top-``k`` neighbor pairs, computed by brute force."""
    points = np.random.default_rng(5).standard_normal((num_vectors, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    neighbor_lists = (
        np.argsort(-(points @ point))[1 : k + 1].tolist() for point in points
    )
    ground_truth = {
        (vec_id, neighbor_id)
        for vec_id, ids in enumerate(neighbor_lists)
        for neighbor_id in ids
    }
    rows = list(enumerate(points.tolist()))
    return table(spark, rows, "vec_id bigint, embedding array<double>"), ground_truth


def test_dense_recall_stays_high_with_many_unclustered_vectors_per_cell(spark):
    embeddings_df, ground_truth = make_unclustered_case(spark, 6000, k=10)
    actual = collect_rows(
        neighbors.find_dense_neighbors(embeddings_df, 64, max_distance=1.4)
    )
    assert len(ground_truth & {row[:2] for row in actual}) / len(ground_truth) >= 0.99


@pytest.mark.parametrize(("recall", "at_most"), [(0.8, 0.9), (1, 1)])
def test_dense_search_adapts_to_target_recall_for_large_k(spark, recall, at_most):
    embeddings_df, ground_truth = make_unclustered_case(spark, 1000, k=40)
    method = CentroidSearch(centres=64, recall=recall, tile_entries=20_000)
    actual = collect_rows(
        neighbors.find_dense_neighbors(embeddings_df, 64, 1.4, k=40, method=method)
    )
    assert len(actual) == len(ground_truth)
    assert (
        recall
        <= len(ground_truth & {row[:2] for row in actual}) / len(ground_truth)
        <= at_most
    )
