"""Test JSON Lines parsing against Python's strict parser. Inputs are synthetic, many deliberately malformed."""

import json
import random

import pytest

from shelfwise.operators import cleaning, parsing
from shelfwise.schemas import ITEM_SCHEMA
from tests.builders import make_line_table
from tests.helpers import assert_rows, collect_rows, table

MALFORMED_LINES = [
    '{"title": "cut',
    '{"title": "a"} trailing',
    '{"title": "a"}{"title": "b"}',
    '{"title": "a"}, {"end": 1}',
    '{"title": "a"},{"end":1}]}',
    '{"title": "a"}}',
    '{"title": "a",}',
    "{'title': 'a'}",
    '{"price": NaN}',
    '{"price": 01}',
    '{"price": 1.}',
    "{1: 2}",
    '{"other": "raw\ttab"}',
    '{"title": "bad \\q", "store": "x"}',
    '{"other": [1, }',
    '[{"title": "a"}]',
    "null",
    '"text"',
    "12",
    "read timed out",
]


def make_numbered_lines(spark, lines):
    return make_line_table(spark, dict(enumerate(lines)))


def collect_column(df, column):
    return [value for _, value in sorted(collect_rows(df.select("line_id", column)))]


def test_only_single_json_objects_are_landed(spark):
    lines_df = make_numbered_lines(
        spark, ["{}", ' {"a": 1}\t', "", " \t", *MALFORMED_LINES]
    )
    expected = ["loaded"] * 2 + ["blank"] * 2 + ["rejected"] * len(MALFORMED_LINES)
    assert (
        collect_column(
            parsing.stringify_lines(lines_df, ["title", "price"]), "line_status"
        )
        == expected
    )
    assert (
        collect_column(parsing.classify_lines(lines_df, ITEM_SCHEMA), "line_status")
        == expected
    )


def test_landing_preserves_literal_formatting(spark):
    cases = {
        '{"v": 1.50}': "1.50",
        '{"v": -0 }': "-0",
        '{"v":1E+999}': "1E+999",
        '{"v": true}': "true",
        '{"v": "5:"}': "5:",
        '{"v": ""}': "",
        r'{"v": ":\"a\" 1, \\\ud83d\udc4d\n"}': ':"a" 1, \\👍\n',
        '{"v": [1.0, "1.0:", null, {"2": ":x", "": []}]}': '[1.0,"1.0:",null,{"2":":x","":[]}]',
        '{"v": 1, "v": 2}': "2",
        r'{"\u0076": 3}': "3",
        '{"v": 1, "v": null}': None,
        '{"V": 1, "w": {"v": 2}}': None,
    }
    assert collect_column(
        parsing.stringify_lines(make_numbered_lines(spark, cases), ["v"]), "v"
    ) == [*cases.values()]


def test_fuzzed_line_validation_matches_python_parser(spark):
    valid_line = json.dumps(
        {"v": ['a\\"', -1.5e-7, {"k": None}], "w": "é, 12]", "x": 10, "y": False}
    )
    rng, lines = random.Random(2), []
    for _ in range(3000):
        line = list(valid_line)
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(line))
            length = rng.randrange(3)
            line[start : start + length] = rng.choices(
                '"\\{}[],:0-.e ', k=rng.randrange(3)
            )
        lines.append("".join(line))

    def try_parse_json(text):
        try:
            return json.loads(text)
        except (ValueError, TypeError):
            return None

    landed_df = parsing.stringify_lines(make_numbered_lines(spark, lines), ["v"])
    for _, _, line, status, value in collect_rows(landed_df.drop("other_fields")):
        assert (status == "loaded") == isinstance(try_parse_json(line), dict), line
        if status == "loaded" and isinstance(try_parse_json(line).get("v"), list):
            assert try_parse_json(value) == try_parse_json(line)["v"], line


def test_field_type_mismatch_rejects_entire_line(spark):
    invalid_records = [
        {"price": "from 14.50"},
        {"price": "1.5"},
        {"rating_number": 12.0},
        {"rating_number": 2**63},
        {"title": 5},
        {"title": True},
        {"title": ["a"]},
        {"features": "one"},
        {"features": '["a"]'},
        {"features": ["a", 1]},
        {"images": [{"url": 5}]},
        {"images": ["a"]},
        {"details": []},
        {"details": {"color": {}}},
    ]
    classified_df = parsing.classify_lines(
        make_numbered_lines(spark, map(json.dumps, invalid_records)), ITEM_SCHEMA
    )
    assert collect_column(classified_df, "line_status") == ["rejected"] * len(
        invalid_records
    )


def test_typed_values_are_unchanged(spark):
    line = (
        '{"price": "x", "price": 3, "rating_number": -9223372036854775808, "categories": [], '
        '"features": ["", null], "images": [null, {"url": 1, "url": "u", "extra": 1}], '
        '"details": {}, "unknown": [1]}'
    )
    loaded_df = parsing.loaded_rows(
        parsing.classify_lines(make_numbered_lines(spark, [line]), ITEM_SCHEMA)
    )
    assert_rows(
        loaded_df.select("price", "rating_number", *ITEM_SCHEMA.names[8:]),
        [
            (
                3.0,
                -(2**63),
                [],
                ["", None],
                None,
                [None, (None, "u")],
                (None, None, None),
            )
        ],
    )


def test_long_strings_are_not_truncated(spark):
    long_text = 'a "quoted" line\n' * 50_000
    landed_df = parsing.stringify_lines(
        make_numbered_lines(spark, [json.dumps({"text": long_text})]), ["text"]
    )
    assert collect_column(landed_df, "text") == [long_text]


def test_read_interactions_validates_only_interaction_fields(spark):
    base_record = {"user_id": "", "parent_asin": "i", "rating": -1, "timestamp": 7}
    overrides = [{"text": 5}, {"timestamp": 7.0}, {"timestamp": "7"}]
    overrides += [{"user_id": 5}, {"parent_asin": None}, {"rating": "5"}]
    lines = [json.dumps(base_record | override) for override in overrides]
    lines.append(json.dumps(base_record).replace("-1", "1e999"))
    assert_rows(
        parsing.read_interactions(make_numbered_lines(spark, lines)),
        [
            (line_id, "Toys", "", "i", -1.0, timestamp)
            for line_id, timestamp in enumerate([7, None, None])
        ],
    )


def test_type_profiling_uses_last_value_for_duplicate_keys(spark):
    lines = [
        '{"a": 1, "a": "1", "": null}',
        '{"a": 1e0, "A": [], "b": {}}',
        '{"a": -3, "b": true}',
    ]
    field_types = [
        ("a", "string"),
        ("", "null"),
        ("a", "number"),
        ("A", "array"),
        ("b", "object"),
    ]
    assert_rows(
        parsing.profile_field_types(
            make_numbered_lines(spark, [*lines, "{}", *MALFORMED_LINES]), ["category"]
        ),
        [
            ("Toys", *pair, 1, 0.25)
            for pair in [*field_types, ("a", "integer"), ("b", "boolean")]
        ],
    )


@pytest.mark.parametrize(
    ("landed", "joined"),
    [
        (r'["a\nb",null,"",1.50]', "a\nb, , 1.50"),
        ("[]", ""),
        ("['a']", "['a']"),
        (None, None),
    ],
)
def test_json_lists_become_plain_text(spark, landed, joined):
    items_df = table(
        spark, [(landed,) * 3], "categories string, features string, description string"
    )
    assert collect_rows(cleaning.join_json_lists(items_df)) == [(joined,) * 3]
