"""Tests for winnowing against a reference implementation and the algorithm's guarantees."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import winnowing
from tests.helpers import assert_rows, collect_rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, documents_of, generate_text


def gram_hash(gram):
    value = (
        sum(ord(c) * pow(winnowing.HASH_BASE, n, 2**64) for n, c in enumerate(gram))
        % 2**64
    )
    return (value ^ value >> 32) * winnowing.HASH_MIX_MULTIPLIER % 2**64


def reference_fingerprints(text, k, window_size):
    indexed_chars = [
        (n, c)
        for n, c in enumerate(text.encode().lower().decode())
        if c.encode().strip()
    ]
    if not indexed_chars:
        return [], []
    chars = [char for _, char in indexed_chars]
    hashes = [
        gram_hash(chars[n : n + k]) for n in range(max(len(indexed_chars) - k + 1, 1))
    ]
    windows = (
        range(n, n + window_size)[: len(hashes)]
        for n in range(max(len(hashes) - window_size + 1, 1))
    )
    selected = sorted(
        {min(window, key=lambda n: (hashes[n] >> 32, -n)) for window in windows}
    )
    return [(hashes[n] + 2**63) % 2**64 - 2**63 for n in selected], [
        indexed_chars[n][0] for n in selected
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("abA É🙂\n\0", max_size=50), min_size=1, max_size=5),
    st.integers(1, 6),
    st.integers(1, 9),
)
def test_selects_rightmost_minimum_hash_per_window(texts, k, window_size):
    actual = winnowing._winnow(
        [text.encode() for text in texts], k, window_size
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_fingerprints(t, k, window_size) for t in texts
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "none"])
def test_document_fingerprints_match_reference(spark, rows):
    actual = winnowing.fingerprint_documents(documents_of(spark, rows), k=3, window=5)
    assert_rows(
        actual,
        [
            (doc_id, reference_fingerprints(text or "", 3, 5))
            for doc_id, text, _ in rows
        ],
    )


def compare_fingerprints(spark, pairs):
    df = table(spark, pairs, "one string, other string").repartition(1)
    fingerprints = df.select(
        "*", *(winnowing.fingerprint(c).alias(f"{c}_print") for c in df.columns)
    )
    fingerprint_cols = "one_print", "other_print"
    comparison_cols = winnowing.jaccard_similarity(
        *fingerprint_cols
    ), winnowing.matching_positions(*fingerprint_cols)
    return collect_rows(fingerprints.select(*df.columns, *comparison_cols))


def test_detects_and_locates_shared_passages(spark):
    min_match_length = winnowing.GRAM_CHARS + winnowing.WINDOW_GRAMS - 1
    passages = [
        generate_text(f"passage {n}", 40).replace(" ", "")[:min_match_length]
        for n in range(100)
    ]
    pairs = [
        (
            f"{generate_text(n, n)} {passage} end",
            f"{generate_text(-n - 1000, 30, 77)}\n{passage.upper()}",
        )
        for n, passage in enumerate(passages)
    ]
    for (
        left_text,
        right_text,
        similarity,
        (left_positions, right_positions),
    ) in compare_fingerprints(spark, pairs):
        assert 0 < similarity and left_positions
        for left, right in zip(left_positions, right_positions, strict=True):
            grams = (
                "".join(suffix.lower().split())
                for suffix in (left_text[left:], right_text[right:])
            )
            assert len({gram[: winnowing.GRAM_CHARS] for gram in grams}) == 1


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    expected_scores = {
        (None, " "): 1,
        (None, text): 0,
        (text, text.upper().replace(" ", "\n ")): 1,
        (text, f"{text} {other_text}"): pytest.approx(0.5, abs=0.05),
        (text, other_text): 0,
    }
    assert {
        row[:2]: row[2] for row in compare_fingerprints(spark, list(expected_scores))
    } == expected_scores
