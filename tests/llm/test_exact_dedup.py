"""Test tree-merge exact deduplication against an in-memory reference."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, queries
from shelfwise.llm.queries_sql import EXACT_DUPLICATES
from tests.brute_force import group_by_prefix
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents_of, select_document_columns


def group_duplicates(rows):
    """Group rows by text, ignoring whitespace, with the row to keep first in each group."""
    ranked = sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    )
    return group_by_prefix(
        [(b"".join((row[1] or "").encode().split()), *row) for row in ranked], 1
    )


def expected_dedup_rows(rows):
    return [
        (row[0], group[0][0], len(group), rank == 0, sha256(content).hexdigest())
        for (content,), group in group_duplicates(rows).items()
        for rank, row in enumerate(group)
    ]


def make_skewed_rows():
    """Generate rows where a third are whitespace variants of one text, some tied on length."""
    rng = random.Random(1)
    variants = ["hot text", "h ottext", "hot\ttext\n", "hot  text"]
    texts = [
        rng.choice(variants) if n % 3 == 0 else f"t {rng.randrange(300)}"
        for n in range(600)
    ]
    return [
        (doc_id, text, "web")
        for doc_id, text in zip(rng.sample(range(600), 600), texts)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "none"])
def test_finds_and_drops_duplicates(spark, rows):
    documents = documents_of(spark, rows)
    assert_rows(
        exact_dedup.find_duplicates(documents).drop("text_hash"),
        expected_dedup_rows(rows),
    )
    deduped = exact_dedup.drop_duplicates(documents)
    assert deduped.dtypes == documents.dtypes
    assert_rows(
        select_document_columns(deduped),
        [group[0] for group in group_duplicates(rows).values()],
    )


def test_deep_merge_tree_with_small_merge_size(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MERGE_BYTES", 20_000)
    actual = exact_dedup.find_duplicates(
        documents_of(spark, make_skewed_rows()), fan_in=2
    )
    assert_rows(actual.drop("text_hash"), expected_dedup_rows(make_skewed_rows()))


def test_hash_collisions_do_not_create_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: F.unhex(F.md5(text).substr(1, 2))
    )
    actual = exact_dedup.find_duplicates(
        documents_of(spark, make_skewed_rows()), fan_in=3
    )
    expected = [row[:4] for row in expected_dedup_rows(make_skewed_rows())]
    assert_rows(actual.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_exact_duplicates(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), EXACT_DUPLICATES, data_dir
    )
