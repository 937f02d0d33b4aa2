"""Tests for how many times a similarity search writes each vector to disk."""

from collections import Counter

import pyarrow as pa
import pytest

from shelfwise.queries import recommendations
from shelfwise.scratch import checkpointed, get_scratch_root, scratch_scope, spooled
from shelfwise.search import blocks, copies, neighbors, tiles
from shelfwise.search.matching import VectorIndex
from shelfwise.sources import files
from tests import brute_force
from tests.builders import make_vector_clusters, make_vector_table, write_sample_dataset
from tests.helpers import assert_rows, collect_rows

QUERIES = [
    recommendations.cold_item_audience,
    recommendations.collect_ranked,
    recommendations.recommend_unseen,
    recommendations.recommendation_coverage,
    recommendations.score_pairs,
    recommendations.lsh_similarity_join,
    recommendations.recommend,
    recommendations.approx_similarity_join,
    recommendations.recommend_from_source,
    recommendations.recommend_from_titles,
    recommendations.similar_items,
]


@pytest.fixture
def times_stored(spark, monkeypatch):
    """Force block search; return a function giving the max checkpoints per query or target."""
    checkpoints, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpoints.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    def get_max_checkpoint_count(is_query):
        tables = [df.toArrow() for df in checkpoints if "is_query" in df.columns]
        block_rows = [
            row
            for df in checkpoints
            if "block" in df.columns
            for row in collect_rows(df)
        ]
        tables += [pa.ipc.open_stream(block).read_all() for _, block in block_rows]
        rows = [
            row
            for table in tables
            for row in table.select(["key", "is_query"]).to_pylist()
        ]
        key_counts = Counter(row["key"] for row in rows if row["is_query"] == is_query)
        return max(key_counts.values(), default=0)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    monkeypatch.setattr(tiles, "copies_too_often", lambda *_: True)
    return get_max_checkpoint_count


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_sample_dataset(spark, tmp_path_factory.mktemp("shop"))


@pytest.mark.parametrize("query", QUERIES)
def test_deduplication_adds_no_checkpoint_for_unique_vectors(
    spark, shop, times_stored, query
):
    assert collect_rows(query(spark, shop))
    assert times_stored(is_query=True) in (1, 2)
    assert times_stored(is_query=False) == 2


@pytest.mark.parametrize("words", [1, 2**20])
def test_hash_collisions_do_not_affect_similarity_join(spark, monkeypatch, words):
    monkeypatch.setattr(copies, "_WORDS", words)
    items = make_vector_clusters("i", 150, seed=2)
    items |= {
        (category, f"{item}b"): items[category, item]
        for category, item in list(items)[:40]
    }
    df = make_vector_table(spark, items)
    assert_rows(
        neighbors.similarity_join(df, df), brute_force.find_close_pairs(items, items)
    )


def test_skewed_partition_is_split_across_blocks(spark):
    df = make_vector_table(spark, {("A", f"i{n}"): {n: 1} for n in range(400)})
    df = df.selectExpr("category", "id AS key", "id AS leader", "vector")
    df = checkpointed(df.repartition(8, "category"))
    sizes = {"A": 400 * 17}
    (blocks_df,) = blocks.pack(df, sizes, [("A",)], min_tasks=8, peaks=sizes).values()
    row_counts = [
        len(pa.ipc.open_stream(block).read_all())
        for _, block in collect_rows(blocks_df)
    ]
    assert sum(row_counts) == 400
    assert max(row_counts) < 100


def test_query_vectors_are_packed_within_search_task(spark, times_stored):
    parallelism = spark.sparkContext.defaultParallelism
    users = {("A", f"u{n}"): {0: 5, 1: 1 + n / 100} for n in range(40 * parallelism)}
    items = {("A", f"i{n}"): {0: 5, 1: 1 + n} for n in range(20)}
    neighbors_df = neighbors.nearest(
        make_vector_table(spark, users), make_vector_table(spark, items)
    )
    assert_rows(
        neighbors_df, brute_force.top(brute_force.find_close_pairs(users, items))
    )
    assert times_stored(is_query=True) == 1


def test_batches_reuse_index_without_leaking_query_data(spark, times_stored):
    items = make_vector_clusters("i", 60, seed=2)
    index = VectorIndex(make_vector_table(spark, items), 1.0, neighbors.EXACT_SEARCH)
    scratch_listings = []
    for batch in range(2):
        users = make_vector_clusters("u", 60, seed=batch)
        with scratch_scope():
            neighbors_df = neighbors.find_nearest_in_index(
                index, make_vector_table(spark, users).coalesce(1)
            )
            assert_rows(
                neighbors_df,
                brute_force.top(brute_force.find_close_pairs(users, items)),
            )
        scratch_listings.append(set(files.list_names(spark, get_scratch_root(spark))))
    assert scratch_listings[1] <= scratch_listings[0]
    assert times_stored(is_query=True) == 0


def test_spooled_rows_leave_no_shuffle_files(spark):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            p
            for p in disk_manager.getAllFiles().mkString("|").split("|")
            if "/shuffle_" in p
        }

    files_before = list_shuffle_files()
    counts_df = (
        spark.range(1000)
        .repartition(3)
        .selectExpr("id % 10 AS digit")
        .groupBy("digit")
        .count()
    )
    spooled_df = spooled(counts_df)
    assert list_shuffle_files() <= files_before
    for df in (spooled_df, counts_df):
        assert_rows(df, [(digit, 100) for digit in range(10)])
