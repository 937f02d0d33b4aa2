"""Test the backtracking byte-level BPE encoder against tiktoken."""

import base64
import sys
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import byte_bpe, queries
from shelfwise.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.helpers import assert_rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, documents_of, stored_rows
from tests.llm.libraries import TEXTS, load_tiktoken_encoding, build_tiktoken_encoding


@cache
def load_codec(name=queries.BYTE_RANKS):
    ranks = read_vocabulary(vocabulary_path(name))
    return byte_bpe.Codec(ranks, unassigned=byte_bpe.unassigned_in_tiktoken())


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_50k.tiktoken"])
@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_token_ids_match_tiktoken(name, text):
    assert load_codec(name).encode(text).tolist() == load_tiktoken_encoding(
        name
    ).encode_ordinary(text)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_matches_tiktoken_with_backtracking_and_unreachable_tokens(extra_tokens, text):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, extra_tokens)]
    ranks = "\n".join(
        f"{base64.b64encode(token).decode()} {n}" for n, token in enumerate(tokens)
    )
    assert byte_bpe.Codec(ranks).encode(text).tolist() == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_all_code_points(spark):
    # The apostrophe starts a contraction only after a letter, digit or space.
    probes = [
        f"{chr(code)}'s"
        for code in range(sys.maxunicode + 1)
        if not 0xD800 <= code < 0xE000
    ]
    rows = [
        (start, "".join(probes[start : start + 4096]))
        for start in range(0, len(probes), 4096)
    ]
    documents = table(spark, rows, "doc_id bigint, text string").repartition(8)
    encoded = byte_bpe.encode_documents(documents, queries.byte_codec(spark)).toArrow()
    actual = dict(zip(*encoded.to_pydict().values()))
    assert [
        start
        for start, text in rows
        if actual[start] != load_tiktoken_encoding().encode_ordinary(text)
    ] == []


def test_encoding_scales_linearly_with_piece_length(monkeypatch):
    class CountingDict(dict):
        lookups = 0

        def get(self, pair):
            self.lookups += 1
            return super().get(pair)

    def count_lookups(repeats):
        monkeypatch.setattr(load_codec(), "_compatible", memo := CountingDict())
        load_codec().encode("theaaaainging" * repeats)
        return memo.lookups

    assert count_lookups(20_000) < 10.1 * count_lookups(2_000)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "none"])
def test_encoding_and_decoding(spark, rows):
    codec = queries.byte_codec(spark)
    encoded = byte_bpe.encode_documents(documents_of(spark, rows), codec)
    expected = [
        (i, load_tiktoken_encoding().encode_ordinary(t or ""), (t or "").encode())
        for i, t, _ in rows
    ]
    assert_rows(byte_bpe.decode_documents(encoded, codec), expected)


def test_decode_handles_null_and_invalid_ids(spark):
    rows = [(1, None), (2, [64, None]), (3, [64, 99_999]), (4, [-1]), (5, [64])]
    encoded = table(spark, rows, "doc_id bigint, ids array<int>")
    decoded = byte_bpe.decode_documents(encoded, queries.byte_codec(spark)).drop("ids")
    assert_rows(decoded, [(1, b""), (2, None), (3, None), (4, None), (5, b"a")])


def test_byte_bpe_round_trip(run, data_dir):
    expected = []
    for doc_id, text, _ in stored_rows(data_dir):
        ids = load_tiktoken_encoding().encode_ordinary(text or "")
        hash_inputs = ",".join(map(str, ids)), text or ""
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
    assert_rows(run(queries.byte_bpe_round_trip), expected)
