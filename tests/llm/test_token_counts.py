"""Tests for pre-tokenization and token counts against the tokenizers library."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from shelfwise.llm import queries, token_counts
from shelfwise.llm.pre_tokens import PreTokenizer
from shelfwise.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.helpers import assert_rows, get_physical_plan, table
from tests.llm.corpus import EDGE_CASE_ROWS, DOCUMENT_SCHEMA, documents_of, stored_rows
from tests.llm.libraries import TEXTS, reference_token_ids


@cache
def load_pre_tokenizer():
    return PreTokenizer(read_vocabulary(vocabulary_path(queries.WORD_TOKENIZER)))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example([f"a{c}b {c} {c}{c}1 '{c}" for c in map(chr, range(0x400))])
def test_pre_tokenized_ids_match_reference(texts):
    split = load_pre_tokenizer().split(pa.array(texts))
    tokenize = load_pre_tokenizer().model.tokenize
    piece_ids = [
        [t.id for t in tokenize(p)] if isinstance(p, str) else list(p)
        for p in split.pieces
    ]
    counts = [len(ids) for ids in piece_ids]
    expected_ids = [reference_token_ids(text) for text in texts]
    assert split.totals(counts).tolist() == [len(ids) for ids in expected_ids]
    assert split.joined(
        pa.array(sum(piece_ids, []), pa.int32()), counts
    ).tolist() == sum(expected_ids, [])


@pytest.fixture
def toy_tokenizer():
    """Build a tokenizer whose vocabulary contains "abc" but whose merges produce "ab" "c"."""
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return tokenizer


def test_only_verified_single_tokens_skip_bpe_merges(toy_tokenizer):
    verified_tokens = token_counts.find_verified_single_tokens(toy_tokenizer)
    assert verified_tokens == {"a", "b", "c", "ab", "bc"}
    counter = token_counts.TokenCounter(toy_tokenizer.to_str(), verified_tokens)
    assert counter.count(pa.array(["ab abc bc cab"])).tolist() == [6]
    assert counter.merged == {"abc": 2, "cab": 2}


def test_rejects_added_tokens_that_strip_whitespace(toy_tokenizer):
    toy_tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="<mask>"):
        PreTokenizer(toy_tokenizer.to_str())


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_count_tokens_handles_edge_cases(spark, name):
    counts = token_counts.count_tokens(
        documents_of(spark, EDGE_CASE_ROWS), vocabulary_path(name)
    )
    expected_rows = [
        (i, len((t or "").encode()), len(reference_token_ids(t, name)))
        for i, t, _ in EDGE_CASE_ROWS
    ]
    assert_rows(counts, expected_rows)


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    counts = token_counts.count_tokens(
        empty_df, vocabulary_path(queries.WORD_TOKENIZER)
    )
    assert "Exchange" not in get_physical_plan(counts)
    assert_rows(counts, [])


def test_document_token_counts(run, data_dir):
    sizes = [
        (i, len((t or "").encode()), len(reference_token_ids(t)))
        for i, t, _ in stored_rows(data_dir)
    ]
    assert_rows(
        run(queries.document_token_counts), [(*row, row[2] > 2048) for row in sizes]
    )
