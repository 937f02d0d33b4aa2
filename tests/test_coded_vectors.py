"""Tests for lossless codebook encoding of the item vectors shuffled to build user profiles."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators import profiles, vectors
from tests.builders import make_vector_table
from tests.helpers import assert_rows
from tests.shuffles import measure_shuffle_bytes


def test_shuffle_bytes_per_weight_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(profiles, "tasks_for_copies", lambda *_: 8)
    rng = random.Random(1)
    weights = [rng.uniform(1, 8) for _ in range(5000)]
    items = {
        ("A", str(n)): {f: weights[f] for f in rng.sample(range(5000), 100)}
        for n in range(1000)
    }
    reviews = spark.range(5000).selectExpr(
        "'A' category",
        "string(id) user_id",
        "string(id div 5) parent_asin",
        "1 + id % 5 rating",
    )
    profiles_df = profiles.user_profiles(
        reviews, make_vector_table(spark, items, "parent_asin")
    )
    assert (
        0
        < measure_shuffle_bytes(spark, profiles_df.select("user_id").collect)
        < 6 * 100 * 5000
    )


def test_encoded_sums_match_unencoded_sums(spark, monkeypatch):
    reviews = spark.range(3000).selectExpr(
        "if(id % 50 = 1, NULL, 'A') AS category",
        "if(id % 3 = 0, 'heavy', string(nullif(id % 900, 7))) AS user_id",
        "concat('i', id % 200) AS parent_asin",
        "nullif(id % 7, 0) AS rating",
    )
    items = {(c, f"i{n}"): {n: 1, 500: n / 7} for n in range(190) for c in ("A", None)}
    items = make_vector_table(spark, items | {("A", "i3"): {}}, "parent_asin")
    items = items.selectExpr(
        "category", "parent_asin", "if(parent_asin != 'i4', vector, NULL)"
    )
    input_dfs = reviews, items.toDF("category", "parent_asin", "vector")
    unencoded = profiles.user_profiles(*input_dfs, 3.0, "seen"), profiles.user_profiles(
        *input_dfs
    )
    monkeypatch.setattr(profiles, "tasks_for_copies", lambda *_: 8)
    monkeypatch.setattr(vectors, "_COMMON_WEIGHTS", 50)
    assert_rows(profiles.user_profiles(*input_dfs, 3.0, "seen"), unencoded[0])
    assert_rows(profiles.user_profiles(*input_dfs), unencoded[1])


@pytest.mark.parametrize("size", [6, 10_000, 2**31 - 1])
def test_codebook_round_trip_is_bit_exact(spark, size):
    codebook = vectors.fit_codebook(
        make_vector_table(spark, {("A", "i"): {0: 0.1, 1: 0.0, 2: 2.0}})
    )
    indices = [0, 1, 2, 3, 4, size - 1]
    values = [0.1, -0.0, np.nan, np.inf, 2.0, 5e-324]
    rows = [
        {"size": size, "indices": indices[:n], "values": values[:n]} for n in (2, 0, 6)
    ]
    decoded = codebook.decode(codebook.encode(pa.array(rows))[1:])
    assert decoded.offsets.tolist() == [0, 0, 6]
    assert decoded.indices.tolist() == indices
    assert decoded.values.tobytes() == np.array(values).tobytes()
