"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfwise.llm import queries
from shelfwise.scratch import staged
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_of,
    select_document_columns,
    stored_rows,
)
from tests.llm.libraries import load_tiktoken_encoding
from tests.llm.test_exact_dedup import group_duplicates
from tests.llm.test_jaccard_join import brute_force_jaccard_pairs


def test_pipeline_end_to_end(spark, data_dir, run):
    accepted_ids = {
        doc_id for doc_id, *_, predicted in run(queries.quality_scores) if predicted
    }
    filtered = [row for row in stored_rows(data_dir) if row[0] in accepted_ids]
    exact_deduped = [group[0] for group in group_duplicates(filtered).values()]
    near_deduped = [
        row
        for row, result in zip(exact_deduped, brute_force_jaccard_pairs(exact_deduped))
        if result[2] == row[0]
    ]
    assert (
        len(stored_rows(data_dir))
        > len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
    )

    mixture = queries.training_mixture(documents_of(spark, near_deduped))
    copy_counts = mixture.report().select("doc_id", "copies")
    ids = {
        doc_id: load_tiktoken_encoding().encode_ordinary(text or "")
        for doc_id, text, _ in near_deduped
    }
    expected = [
        (i, len(ids[i]), ids[i])
        for i in Counter(dict(collect_rows(copy_counts))).elements()
    ]
    original_limit = spark.conf.get(corpus_pipeline.ARROW_BATCH_OPTION)
    assert_rows([row[:3] for row in run(corpus_pipeline.run)], expected)
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_OPTION) == original_limit


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "none"])
def test_all_stages_handle_edge_cases(spark, data_dir, rows):
    docs = original = documents_of(spark, rows)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = staged(stage(spark, docs, data_dir))
        input_rows = rows
        rows = collect_rows(select_document_columns(docs))
        assert docs.dtypes == original.dtypes
        assert set(rows) <= set(input_rows) and bool(rows) == bool(input_rows)
    assert_rows(
        encode(spark, docs, data_dir).select("doc_id"), [row[:1] for row in rows]
    )
