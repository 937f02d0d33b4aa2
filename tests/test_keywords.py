"""Test item keyword extraction, including its shuffle and broadcast sizes."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import skew, vocabulary
from tests.helpers import assert_rows, table
from tests.shuffles import measure_shuffle_bytes

DOCUMENT_SCHEMA = "category string, parent_asin string, tokens array<string>"


def catalogue(spark, num_items, num_tokens):
    """Build synthetic items, each with tokens from a shared 500-term vocabulary and one unique token."""
    shared_tokens_expr = (
        f"transform(sequence(1, {num_tokens}), n -> string(pmod(xxhash64(id, n), 500)))"
    )
    return spark.range(num_items, numPartitions=2).selectExpr(
        "'A' AS category",
        "string(id) AS parent_asin",
        f"{shared_tokens_expr} || array('own' || id) AS tokens",
    )


def test_common_terms_are_counted_and_pruned_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_items, num_tokens = 1000, 200
    documents_df = catalogue(spark, num_items, num_tokens)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: vocabulary.extract_item_keywords(documents_df).collect()
    )
    assert shuffle_bytes < 3 * num_items * num_tokens


def test_broadcast_size_does_not_grow_with_vocabulary(spark, monkeypatch):
    row_counts, original_broadcast = [], F.broadcast
    monkeypatch.setattr(vocabulary, "COMMON_TERMS", 600)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    assert (
        vocabulary.extract_item_keywords(catalogue(spark, 2000, 20)).count() == 5 * 2000
    )
    assert 100 < max(row_counts) <= 600


@pytest.mark.parametrize(
    ("common_terms", "broadcast_bytes"), [(1, 0), (6, 2**20), (1000, 2**20)]
)
def test_handles_duplicate_null_and_empty_documents(
    spark, monkeypatch, common_terms, broadcast_bytes
):
    monkeypatch.setattr(vocabulary, "COMMON_TERMS", common_terms, raising=False)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    documents = [
        *[("A", "twice", ["kite", "red", "kite"])] * 2,
        ("A", "once", ["red", "", "yarn", "ball", "yarn", "cord"]),
        ("A", None, [None, "red", None]),
        ("A", "blank", [""]),
        ("A", "empty", []),
        ("A", "missing", None),
        (None, "once", ["kite", "all"]),
        (None, "plain", ["all"]),
    ]
    assert_rows(
        vocabulary.extract_item_keywords(table(spark, documents, DOCUMENT_SCHEMA), k=2),
        [
            ("A", "twice", "kite", 1, 4 * math.log(8 / 3)),
            ("A", "twice", "red", 2, 2 * math.log(8 / 5)),
            ("A", "once", "yarn", 1, 2 * math.log(8 / 2)),
            ("A", "once", "ball", 2, math.log(8 / 2)),
            ("A", None, None, 1, 2 * math.log(8 / 2)),
            ("A", None, "red", 2, math.log(8 / 5)),
            (None, "once", "kite", 1, math.log(3 / 2)),
        ],
    )
    assert_rows(vocabulary.extract_item_keywords(table(spark, [], DOCUMENT_SCHEMA)), [])
