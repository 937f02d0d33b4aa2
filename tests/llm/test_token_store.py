"""Tests for Simple-8b against a scalar encoder, and token stores against the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from shelfwise.llm import queries, simple8b, token_store
from shelfwise.llm.vocabularies import vocabulary_path
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents_of, generate_text, stored_rows
from tests.llm.libraries import reference_token_ids


@st.composite
def id_streams(draw):
    """Generate runs of IDs with one bit width per run, some wide enough to need escape encoding."""
    rng = np.random.default_rng(draw(st.integers(0, 99)))
    runs = [np.empty(0, np.uint64)]
    run_specs = st.tuples(st.integers(0, 64), st.integers(1, 300))
    for bits, count in draw(st.lists(run_specs, max_size=8)):
        runs.append(rng.integers(0, 2**bits, count, np.uint64))
    return np.concatenate(runs).view(np.int64)


def pack_words_greedily(block):
    while block:
        if block[0] >> 60:
            yield block[0] >> 60
            yield 1 << 60 | block.pop(0) % 2**60
            continue
        selector, (count, width) = max(
            (selector, (count, width))
            for selector, (count, width) in enumerate(simple8b.LAYOUTS)
            if 0 < count <= len(block) and max(block[:count]) < 2**width
        )
        yield selector << 60 | sum(
            block.pop(0) << slot * width for slot in range(count)
        )


@settings(max_examples=100, deadline=None, database=None)
@given(id_streams(), st.data())
def test_words_are_packed_greedily_and_any_range_decodes(ids, data):
    words, block_offsets = simple8b.encode(ids)
    starts = range(0, len(ids), simple8b.BLOCK_IDS)
    unsigned_ids = ids.view(np.uint64).tolist()
    blocks = [
        list(pack_words_greedily(unsigned_ids[i : i + simple8b.BLOCK_IDS]))
        for i in starts
    ]
    assert words.tolist() == sum(blocks, [])
    assert block_offsets.tolist() == list(accumulate(map(len, blocks), initial=0))[:-1]
    assert simple8b.decode(words).tolist() == ids.tolist()
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(
        simple8b.decode_range(words, block_offsets, start, stop), ids[start:stop]
    )


def test_boundary_values_round_trip():
    ids = [0, -100, 2**60 - 1, 2**60, 2**63 - 1, -(2**63), -1, 5]
    assert simple8b.decode(simple8b.encode(ids)[0]).tolist() == ids


@pytest.fixture
def write(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def write_store(rows, tokenizer_name=queries.WORD_TOKENIZER):
        path = str(tmp_path / "store")
        token_store.write_tokens(
            documents_of(spark, rows), path, vocabulary_path(tokenizer_name), 1, 4000
        )
        return path

    return write_store


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_form_contiguous_token_stream(spark, write, name):
    actual_rows = collect_rows(
        token_store.read_tokens(spark, write(EDGE_CASE_ROWS, name)).orderBy("start")
    )
    expected_rows = [
        (doc_id, [*reference_token_ids(text, name), 1])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows([(doc_id, ids) for doc_id, _, ids in actual_rows], expected_rows)
    doc_ids, starts, ids = zip(*actual_rows)
    assert list(starts) == list(accumulate(map(len, ids), initial=0))[:-1]
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]


def test_read_tokens_filters_by_doc_id_range(spark, write):
    path = write([(3 * n, generate_text(n, 100), "web") for n in range(100)])
    all_rows = collect_rows(token_store.read_tokens(spark, path))
    for low, high in ((40, 200), (4, 5)):
        expected_rows = [row for row in all_rows if low <= row[0] <= high]
        assert_rows(token_store.read_tokens(spark, path, (low, high)), expected_rows)


def test_empty_store_can_be_read_but_not_overwritten(spark, write):
    assert_rows(token_store.read_tokens(spark, write([])), [])
    with pytest.raises(AnalysisException, match="already exists"):
        write([])


def test_packed_token_ids(run, data_dir):
    expected_rows, start = [], 0
    for doc_id, text, _ in sorted(stored_rows(data_dir)):
        ids = np.array([*reference_token_ids(text), 1], "<u4")
        expected_rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(run(queries.packed_token_ids), expected_rows)
