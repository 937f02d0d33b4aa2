"""Test source mixing against a reference water-filling implementation."""

import random

import pytest

from shelfwise.llm import mixing, queries
from tests.brute_force import group_by_prefix
from tests.helpers import assert_rows, collect_rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents_of,
    select_document_columns,
    generate_text,
    stored_rows,
)


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(0.01, [6, 3, 1, 0]), (0.3, [20, 180, 100, 0]), (5, [20, 180, 1600, 0])],
)
def test_water_fill_handles_cascading_source_caps(spark, budget, targets):
    rows = [("a", 10, 6.0), ("b", 90, 3.0), ("c", 800, 1.0), ("d", 100, None)]
    sources = table(spark, rows, "source string, source_size bigint, weight double")
    allocations = mixing.water_fill(sources, budget, max_epochs=2)
    assert_rows(allocations.select("source", "target"), zip("abcd", targets))


def assert_training_mixture(report, rows):
    doc_sizes = [
        (source, doc_id, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    source_sizes = {
        name: sum(size for _, size in docs)
        for (name,), docs in group_by_prefix(doc_sizes, 1).items()
    }
    sorted_sources = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted_sources)}
    targets = {}
    while weights:
        level = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        for name in [
            n for n in weights if weights[n] * level > 2 * source_sizes[n]
        ] or list(weights):
            targets[name] = min(weights.pop(name) * level, 2 * source_sizes[name])

    expected = [
        (doc_id, size, source_sizes[name], targets[name])
        for name, doc_id, size in doc_sizes
    ]
    assert_rows([row[:4] for row in report], expected, tolerance=1e-6)
    assert all(row[6] in (0, 1, 2) and row[4] == row[6] * row[1] for row in report)
    for name, target in targets.items():
        max_size = max(
            row[2] * doc_sizes.count(row) for row in doc_sizes if row[0] == name
        )
        assert (
            abs(sum(row[4] for row in report if row[5] == name) - target)
            <= max_size / 2 + 1e-6
        )


def make_skewed_rows():
    rng = random.Random(3)
    sources = ["hot"] * 4 + ["Zoo", "é", "a", None, "b", "c", "😀", "￮"]
    rows = [
        (n, generate_text(n, rng.randrange(30)), rng.choice(sources))
        for n in range(600)
    ]
    return [*rows, (600, " ", "wordless")]


@pytest.mark.parametrize("rows", [make_skewed_rows(), EDGE_CASE_ROWS, []], ids=len)
def test_mixture_meets_targets_and_matches_report(spark, rows):
    documents = documents_of(spark, rows)
    mixture = queries.training_mixture(documents)
    report = collect_rows(mixture.report())
    mixed = mixture.documents()
    assert_training_mixture(report, rows)
    assert mixed.dtypes == documents.dtypes
    sampled = collect_rows(select_document_columns(mixed))
    assert set(sampled) <= set(rows)
    assert_rows(
        [(i, s) for i, _, s in sampled],
        [(r[0], r[5]) for r in report for _ in range(r[6])],
    )


def test_sampling_depends_on_seed_not_partitioning(spark, configure):
    def sample_rows(documents, seed):
        weights = mixing.named_weights({"hot": 3, "a": 1})
        mixture = mixing.Mixture(
            documents, weights, budget=0.2, max_epochs=1, seed=seed
        )
        return sorted(collect_rows(select_document_columns(mixture.documents())))

    documents = documents_of(spark, make_skewed_rows())
    baseline = sample_rows(documents, seed=1)
    assert {source for *_, source in baseline} == {"hot", "a"}
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        sample_rows(documents.repartition(3, "doc_id"), seed=1)
        == baseline
        != sample_rows(documents, seed=2)
    )


def test_source_mixture(run, data_dir):
    assert_training_mixture(run(queries.source_mixture), stored_rows(data_dir))
