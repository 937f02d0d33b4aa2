"""Tests for column functions on edge-case values."""

import datetime
import math
import random

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from shelfwise.functions import numbers, text
from shelfwise.functions.list_literals import parse_list_literal
from shelfwise.functions.sampling import in_sample
from tests import brute_force
from tests.helpers import evaluate, collect_rows, table


def check(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"4": 4.0, " 4.0 ": 4.0, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0}
    invalid = [
        "",
        " ",
        "None",
        "nan",
        "Infinity",
        "4,0",
        "1.5f",
        "0x10",
        "1e999",
        "4\n",
        "٤",
        None,
    ]
    check(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_integer_parsers_truncate_or_round(spark):
    check(
        spark,
        numbers.parse_truncated,
        {"12.7": 12, "-0.9": 0, "3.0": 3, "4294967295": None},
    )
    check(
        spark,
        numbers.parse_rounded,
        {
            "12.7": 13,
            "2.5": 3,
            "-2.5": -3,
            "1e-999999999": 0,
            "2147483647.5": None,
            "1e30": None,
        },
    )


def test_parse_rounded_preserves_bigint_precision(spark):
    cases = {"9223372036854775807": 2**63 - 1, "9223372036854775808": None}
    check(spark, lambda value: numbers.parse_rounded(value, "bigint"), cases)


def test_parse_float_or_nan_preserves_nan(spark):
    results = evaluate(
        spark, numbers.parse_float_or_nan, ["NaN", "nan", "$9.99", "None", "7.5"]
    )
    assert all(map(math.isnan, results[:2])) and results[2:] == [None, None, 7.5]


def test_parse_boolean(spark):
    false_cases = dict.fromkeys(["tRue", "yes", "1", "True ", None], False)
    check(
        spark,
        numbers.parse_boolean,
        dict.fromkeys(["TRUE", "true", "True"], True) | false_cases,
    )


def test_timestamps_truncate_to_seconds_and_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    cases = {
        "1588687728923": datetime.datetime(2020, 5, 5, 14, 8, 48),
        "1.588687728e+12": datetime.datetime(2020, 5, 5, 14, 8, 48),
        "-999": datetime.datetime(1970, 1, 1),
        "253402300799999": datetime.datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_cases = dict.fromkeys(["253402300800000", "1e300", "2021-03-04 05:06:07"])
    check(spark, numbers.epoch_ms_to_timestamp, cases | invalid_cases)
    dates = evaluate(
        spark,
        lambda seconds_col: numbers.utc_date(F.col(seconds_col)),
        [-1, 0],
        "bigint",
    )
    assert dates == [datetime.date(1969, 12, 31), datetime.date(1970, 1, 1)]


def test_flatten_list_text_and_normalize_text(spark):
    check(
        spark,
        text.flatten_list_text,
        {"""['Tools', "Men's"]""": "Tools, Mens", None: ""},
    )
    cases = {
        "<b>Men's</b> 12V Drill": "men s 12v drill",
        "Café &amp; Bar": "caf amp bar",
        "a < b\n> c <> d": "a c d",
        "no\N{NO-BREAK SPACE}break\t": "no break",
        "!!!": "",
    }
    check(spark, text.normalize_text, cases)
    check(
        spark,
        text.normalize_text,
        {normalized: normalized for normalized in cases.values()},
    )


def test_truncation_counts_code_points(spark):
    check(spark, lambda value: text.truncate_text(value, 2), {"🎁é!": "🎁é", "a": "a"})


def test_tokenization_matches_mllib(spark):
    texts = [
        "The Red  lamp, red  ",
        "",
        "   ",
        " a\tb\n",
        "ΟΔΟΣ İ",
        "x\N{NO-BREAK SPACE}y \v\f",
    ]
    df = table(spark, [(value,) for value in texts], "text string")
    df = Tokenizer(inputCol="text", outputCol="all").transform(df)
    df = StopWordsRemover(inputCol="all", outputCol="kept").transform(df)
    actual_df = df.select(
        text.tokenize("text"), text.remove_stop_words(text.tokenize("text"))
    )
    assert collect_rows(actual_df) == collect_rows(df.select("all", "kept"))
    check(
        spark,
        lambda value: text.tokenize(value, keep_empty=False),
        {None: (), " a  ": ("a",)},
    )


def test_parse_list_literal_round_trips_python_repr(spark):
    # Generate strings from characters that trigger quoting or escaping in repr().
    alphabet = "ab ,[]'\"\\\n\r\t\x00\xa0é\u200b\ufeff🎁\U000e0001xuUN"
    rng = random.Random(1)
    lists = [
        tuple(
            rng.choice(
                [None, "None", "".join(rng.choices(alphabet, k=rng.randrange(9)))]
            )
            for _ in range(rng.randrange(5))
        )
        for _ in range(400)
    ]
    lists.append(("long\n" * 30_000,) + ("many",) * 5_000)
    check(
        spark, parse_list_literal, {repr(list(entries)): entries for entries in lists}
    )


def test_parse_list_literal_handles_malformed_input(spark):
    malformed = ["", "a", "['a'", "['a' 'b']", "['a',]", "[1]", "[['a']]"]
    malformed += [r"['\q']", r"['\U00110000']"]
    check(
        spark,
        parse_list_literal,
        dict.fromkeys(malformed) | {r"['\ud83d']": ("\ufffd",)},
    )


def test_sampling_is_deterministic_by_key_and_seed(spark):
    keys = ["", "é", *(f"user{n}" for n in range(500))]
    check(spark, in_sample, {key: brute_force.is_sampled(key) for key in keys})
    reseeded = evaluate(spark, lambda key: in_sample(key, seed=7), keys)
    assert reseeded != evaluate(spark, in_sample, keys)
    with pytest.raises(ValueError, match="fraction"):
        in_sample("key", 20)
