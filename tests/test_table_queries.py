"""Tests that check full-table queries with no single SQL reference result against plain Python."""

import ast
import json
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from shelfwise.queries import cleaning, ingest, interactions, quality, reports
from shelfwise.queries.cleaning_sql import CAST_ITEM_NUMBERS, flatten_list_sql
from shelfwise.queries.ingest_sql import LAND_ITEMS
from shelfwise.queries.interactions_sql import USABLE_RATINGS
from shelfwise.queries.quality_sql import NULL_PROFILE, TOP_CATEGORIES
from shelfwise.schemas import ITEM_SCHEMA, REVIEW_SCHEMA
from tests import brute_force
from tests.brute_force import group_by_prefix
from tests.helpers import assert_rows, run_sql


def test_preview_shows_stored_rows(run, data_dir):
    previews = group_by_prefix(run(ingest.preview_landed), 2)
    for kind, table_name in (("review", "landed_reviews"), ("meta", "landed_items")):
        stored_rows = run_sql(f"FROM {table_name}", data_dir).to_pylist()
        for category, row_count in Counter(
            row["category"] for row in stored_rows
        ).items():
            row_numbers, records = zip(*sorted(previews[kind, category]), strict=True)
            assert row_numbers == tuple(range(1, min(row_count, 5) + 1))
            assert all(json.loads(record) in stored_rows for record in records)


def test_land_items_preserves_content(run, expected):
    def normalize_json(rows):
        """Normalize nested JSON for comparison, since engines may escape it differently."""
        return [
            (
                *row[:9],
                *(repr(json.loads(t)) if t and t[0] in "[{" else t for t in row[9:]),
            )
            for row in rows
        ]

    assert_rows(
        normalize_json(run(ingest.land_items)),
        normalize_json(expected.select("*", LAND_ITEMS)),
    )


def test_schema_inference_preserves_all_records(spark, data_dir, expected):
    converted_df = ingest.jsonl_to_parquet(spark, data_dir).select(
        "category", "parent_asin", "title"
    )
    assert_rows(
        converted_df, expected.select("category, parent_asin, title", LAND_ITEMS)
    )


def test_reads_typed_reviews_from_gzip(run, expected):
    types = dict(
        rating=float | int, timestamp=int, helpful_vote=int, verified_purchase=bool
    )
    expected_rows = []
    for category, line in expected.select("category, raw_line", "FROM review_lines"):
        try:
            review = dict.fromkeys(REVIEW_SCHEMA.names) | json.loads(line)
        except (ValueError, TypeError):
            continue
        if all(
            isinstance(review[name], field_type | None)
            for name, field_type in types.items()
        ):
            expected_rows.append(
                (category, *(review[name] for name in REVIEW_SCHEMA.names))
            )
    assert_rows(run(ingest.read_jsonl), expected_rows)


def test_stringified_items_round_trip(run, expected):
    parsers = {"string": str, "double": float}
    parsed_rows = [
        [
            (
                None
                if text is None
                else parsers.get(field.dataType.typeName(), json.loads)(text)
            )
            for field, text in zip(ITEM_SCHEMA, row, strict=True)
        ]
        for row in run(ingest.stringify_columns)
    ]
    assert_rows(parsed_rows, expected.select("*", "FROM typed_items"))


def test_restored_lists_match_literal_eval(run, expected):
    columns = "nullif(nullif(COLUMNS('^(parent_asin|categories|features|desc)'), 'None'), 'nan')"
    expected_rows = [
        (item, *(ast.literal_eval(text) if text else None for text in list_literals))
        for item, *list_literals in expected.select(columns, "FROM landed_items")
    ]
    assert_rows(
        [(row[1], *row[8:]) for row in run(cleaning.restore_landed_items)],
        expected_rows,
    )


def test_item_data_profile(run, expected):
    null_stats = {name: stats for name, *stats in expected.select("*", NULL_PROFILE)}
    sections = {
        "size": [("rows", null_stats["title"][0]), ("columns", len(null_stats))],
        "schema": [
            (name, null_stats[name][0] - null_stats[name][1])
            for name in ITEM_SCHEMA.names
        ],
        "top_category": [
            row[1:] for row in sorted(expected.select("*", TOP_CATEGORIES))
        ],
        "missing_pct": [
            (name, null_stats[name][2]) for name in ("brand", "title", "description")
        ],
    }
    expected_rows = [
        (s, n, *entry)
        for s, rows in sections.items()
        for n, entry in enumerate(rows, 1)
    ]
    assert_rows([row[:4] for row in run(quality.profile_items)], expected_rows)
    schema_rows = [
        ("schema", n, name, count)
        for n, name, _, count in run(quality.describe_columns)
    ]
    assert_rows(schema_rows, [row for row in expected_rows if row[0] == "schema"])


def test_landed_review_data_profile(run, expected):
    category_counts = Counter(
        category for (category,) in expected.select("category", "FROM landed_reviews")
    )
    report = group_by_prefix(sorted(run(quality.profile_table)), 1)
    assert [row[1:3] for row in report["size",]] == [
        ("rows", category_counts.total()),
        ("columns", 11),
    ]
    assert [
        row[1:3] for row in report["top_category",]
    ] == category_counts.most_common()


def test_five_core(run, expected):
    core, size = expected.select("*", USABLE_RATINGS), None
    while size != (size := len(core)):
        user_counts, item_counts = (
            Counter(row[side] for row in core) for side in (0, 1)
        )
        core = [
            row for row in core if user_counts[row[0]] >= 5 and item_counts[row[1]] >= 5
        ]
    assert_rows(run(interactions.five_core), core)


def test_rating_graph_components(run, expected):
    components = brute_force.connected_components(
        (("user", r[0]), ("item", r[1])) for r in expected.ratings
    )
    expected_rows = []
    for component in {
        id(component): component for component in components.values()
    }.values():
        users = [node_id for node_type, node_id in component if node_type == "user"]
        summary = min(users), len(users), len(component) - len(users)
        expected_rows += [(*node, *summary) for node in component]
    assert_rows(run(interactions.rating_graph_components), expected_rows)


def test_distinct_count_estimates(run, expected):
    result = run(reports.approx_distinct_counts)
    scopes = {("all", "")} | {("category", category) for category, *_ in expected.seen}
    assert {row[:2] for row in result} == scopes
    for scope, category, review_count, *estimates in result:
        pairs = [r[1:3] for r in expected.reviews if scope == "all" or r[0] == category]
        exact_counts = [
            len({user for user, _ in pairs}),
            len({item for _, item in pairs}),
            len(set(pairs)),
        ]
        assert review_count == len(pairs)
        assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_overlap_estimates(run, expected):
    users = {
        c: {user for user, _ in rows}
        for (c,), rows in group_by_prefix(expected.seen, 1).items()
    }
    result = run(reports.approx_category_overlap)
    assert sorted(row[:2] for row in result) == list(combinations(sorted(users), 2))
    for left, right, *estimates in result:
        exact_counts = [
            len(users[left] | users[right]),
            len(users[left] & users[right]),
        ]
        assert estimates == pytest.approx(exact_counts, abs=0.02 * exact_counts[0])


def test_heavy_hitter_estimates(run, expected):
    category_counts = Counter(review[0] for review in expected.reviews)
    key_counts = Counter((r[0], "user", r[1]) for r in expected.reviews)
    key_counts.update((r[0], "item", r[2]) for r in expected.reviews)
    result = {row[:3]: row[3:] for row in run(reports.approx_heavy_keys)}
    assert {
        key
        for key, count in key_counts.items()
        if count >= 0.002 * category_counts[key[0]]
    } <= set(result)
    for key, (estimate, total) in result.items():
        assert total == category_counts[key[0]]
        assert abs(estimate - key_counts[key]) <= 0.001 * total <= key_counts[key]


def test_quantile_estimates(run, expected):
    sources = {
        "price": ("price", CAST_ITEM_NUMBERS),
        "rating_number": ("rating_number", CAST_ITEM_NUMBERS),
        "features_length": (
            f"length({flatten_list_sql('features')})",
            "FROM landed_items",
        ),
        "description_length": (
            f"length({flatten_list_sql('description')})",
            "FROM landed_items",
        ),
    }
    samples = group_by_prefix(
        (
            (category, measure, value)
            for measure, (column, source) in sources.items()
            for category, item, value in expected.select(
                f"category, parent_asin, {column}", source
            )
            if item is not None and value is not None and value == value
        ),
        2,
    )
    result = run(reports.approx_item_quantiles)
    assert len({row[:3] for row in result}) == len(result) == 6 * len(samples)
    for category, measure, percentile, count, estimate in result:
        values = sorted(value for (value,) in samples[category, measure])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.01 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
