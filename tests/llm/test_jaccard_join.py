"""Test the Jaccard join and its T-occurrence search against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import jaccard_join, queries, routing, shingles
from shelfwise.llm.divide_skip import InvertedIndex
from shelfwise.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_of,
    select_document_columns,
    generate_text,
)

_SETS = st.sets(st.integers(0, 24), min_size=1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(_SETS, min_size=1, max_size=40),
    _SETS,
    st.sampled_from([1, 3, 16]),
    st.data(),
)
def test_divide_skip_finds_sets_meeting_min_overlap(sets, query, block_sets, data):
    min_overlaps = data.draw(st.lists(st.integers(1, 12), max_size=len(sets)))
    *arrays, query_array = (
        np.array(sorted(members), np.uint64) for members in (*sets, query)
    )
    actual = InvertedIndex(arrays, block_sets).search(
        query_array, np.array(min_overlaps, np.int64)
    )
    assert actual.tolist() == [
        n
        for n, threshold in enumerate(min_overlaps)
        if len(sets[n] & query) >= threshold
    ]


@pytest.mark.parametrize("least", [20, 60, 110])
def test_divide_skip_handles_long_queries_across_many_blocks(least):
    rng = np.random.default_rng(least)
    sets = [
        np.unique(rng.geometric(0.01, n)).astype(np.uint64)
        for n in rng.integers(1, 400, 300)
    ]
    index = InvertedIndex(sets, block_sets=1)
    for query in sets[:15]:
        expected = [
            n
            for n, members in enumerate(sets)
            if np.isin(query, members).sum() >= least
        ]
        assert index.search(query, np.full(len(sets), least)).tolist() == expected


def brute_force_jaccard_pairs(rows, width=5, percent=75):
    shingle_sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (src, dst)
        for (src, a), (dst, b) in permutations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    components = brute_force.connected_components(edges)
    neighbors = brute_force.group_by_prefix(edges, 1)
    expected = []
    for index, row in enumerate(rows):
        ids = {rows[member][0] for member in components.get(index, {index})} - {None}
        expected.append(
            (
                row[0],
                len(shingle_sets[index]),
                min(ids, default=None),
                len(neighbors[index,]),
            )
        )
    return expected


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(30)}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Generate a dense cluster, an edit chain, a shared passage, and pairs near the threshold."""
    rng, texts = random.Random(2), [generate_text("chain", 100)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(generate_text("crowd", 90), rng.randrange(4), rng)
        for _ in range(200)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, rng.randrange(2, 40))}"
        for n in range(80)
    ]
    texts += [
        generate_text("on", 34),
        generate_text("on", 44),
        generate_text("off", 33),
        generate_text("off", 44),
    ]
    texts += [
        "Few Words",
        "few\twords ",
        "few words more",
        "É",
        "é",
        "go " * 9,
        "GO " * 50,
    ]
    return [
        (n, text, "web") for n, text in zip(rng.sample(range(999), len(texts)), texts)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "shard_shingles"),
    [(5, 75, 2**19), (5, 75, 1500), (2, 55, 4000)],
)
def test_finds_all_pairs_regardless_of_sharding(spark, width, percent, shard_shingles):
    documents = documents_of(spark, make_near_duplicate_rows())
    actual = jaccard_join.find_near_duplicates(
        documents, width, percent / 100, shard_shingles
    )
    assert_rows(
        actual.drop("kept", "text_hash"),
        brute_force_jaccard_pairs(make_near_duplicate_rows(), width, percent),
    )


def test_shingle_counts_are_independent_of_fan_out(spark, monkeypatch):
    documents = documents_of(spark, make_near_duplicate_rows())
    baseline = shingles.describe_sets(documents, 5, Fraction(3, 4))
    assert 0 < baseline.filter("prefix IS NULL").count() < 100
    monkeypatch.setattr(shingles, "FAN_OUT", 2)
    assert_rows(shingles.describe_sets(documents, 5, Fraction(3, 4)), baseline)


@pytest.fixture
def route_counts(monkeypatch):
    """Record the number of routes in each search pass."""
    counts, original_deal = [], routing.deal

    def count_routes(sets, routes, shard_shingles):
        counts.append(routes.count())
        return original_deal(sets, routes, shard_shingles)

    monkeypatch.setattr(routing, "deal", count_routes)
    return counts


@pytest.mark.parametrize("shard_shingles", [50, 1500])
def test_skipping_intra_cluster_edges_preserves_components(
    spark, route_counts, shard_shingles
):
    rows = [*make_near_duplicate_rows(), *EDGE_CASE_ROWS]
    actual = jaccard_join.find_near_duplicates(
        documents_of(spark, rows), shard_shingles=shard_shingles, count_links=False
    )
    assert_rows(
        actual.drop("kept", "text_hash"),
        [row[:3] for row in brute_force_jaccard_pairs(rows)],
    )
    assert len(route_counts) == 2


def test_clusters_route_linearly_and_merge_via_bridging_document(spark, route_counts):
    bodies = (
        generate_text("joined", 100),
        generate_text("joined", 150),
        generate_text("apart", 100),
    )
    texts = [f"{body} ending{n}" for body in bodies for n in range(200)] + [
        generate_text("joined", 124)
    ]
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    actual = jaccard_join.find_near_duplicates(
        documents_of(spark, rows), shard_shingles=1000, count_links=False
    )
    assert_rows(actual.groupBy("component_id").count(), [(0, 401), (400, 200)])
    assert sum(route_counts) < 2 * len(rows)


def test_routes_pairs_at_threshold_but_not_shared_phrases(spark, route_counts):
    texts = [
        generate_text(n, quarters * n + 4) for n in range(1, 41) for quarters in (3, 4)
    ]
    for n in range(30):
        body = generate_text(f"body {n}", 60)
        prefix = generate_text(100 + n, 6)
        suffix = generate_text(101 + n, 6)
        texts += [body, f"{prefix} {body} {suffix}"]
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    actual = jaccard_join.find_near_duplicates(
        documents_of(spark, rows), shard_shingles=1
    )
    expected = brute_force_jaccard_pairs(rows)
    assert_rows(actual.drop("kept", "text_hash"), expected)
    assert sum(route_counts) == sum(degree for *_, degree in expected) / 2 == 70


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=len)
def test_handles_edge_cases(spark, rows):
    actual = jaccard_join.find_near_duplicates(documents_of(spark, rows))
    assert_rows(actual.drop("kept", "text_hash"), brute_force_jaccard_pairs(rows))


def test_keeps_one_row_per_component(spark):
    documents = documents_of(spark, EDGE_CASE_ROWS)
    deduped = jaccard_join.drop_near_copies(documents)
    assert deduped.dtypes == documents.dtypes
    assert_rows(
        select_document_columns(deduped),
        {row for row in EDGE_CASE_ROWS if row[0] is not None},
    )


def test_near_duplicate_classes(spark, data_dir):
    actual = queries.near_duplicate_classes(spark, data_dir)
    assert_matches_sql(actual, NEAR_DUPLICATE_CLASSES, data_dir)
