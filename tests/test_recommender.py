"""Test vectors, profiles and recommendations on a catalogue small enough to verify by hand."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import Vectors

from shelfwise.functions import vectors as vector_functions
from shelfwise.operators import audits, profiles, recommend, tfidf, vectors
from shelfwise.scratch import checkpointed
from tests import brute_force
from tests.builders import VECTOR_TYPE, make_vector_clusters, make_vector_table
from tests.helpers import assert_rows, collect_rows, table

ITEM_SCHEMA = "category string, parent_asin string, combined_text string"
REVIEW_SCHEMA = "category string, user_id string, parent_asin string, rating float"
TEXTS = {"i1": "red drill", "i2": "red lamp", "i3": "blue lamp", "i4": "the"}
RATINGS = [
    ("u1", "i1", 5),
    ("u1", "i2", 1),
    ("u2", "i2", 4),
    ("u2", "i3", 2),
    ("wordless", "i4", 5),
    ("unlisted", "i9", 5),
    ("cancelled", "i1", 1),
    ("cancelled", "i1", -1),
]


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, [("A", *item) for item in TEXTS.items()], ITEM_SCHEMA)


@pytest.fixture(scope="module")
def reviews(spark):
    return table(spark, [("A", *rating) for rating in RATINGS], REVIEW_SCHEMA)


@pytest.fixture(scope="module")
def item_vectors(items):
    return checkpointed(tfidf.item_vectors(items))


@pytest.fixture(scope="module")
def users(reviews, item_vectors):
    return checkpointed(profiles.user_profiles(reviews, item_vectors))


def test_item_without_tokens_counts_toward_idf_and_has_zero_vector(item_vectors):
    vectors_by_item = {item: vector for _, item, vector in collect_rows(item_vectors)}
    assert vectors_by_item["i4"] == (10_000, (), ())
    assert vectors_by_item["i1"][:2] == (10_000, (52, 3536))
    assert vectors_by_item["i1"][2] == pytest.approx((0.510826, 0.916291), abs=1e-6)


def test_recommendations_are_nested_per_user(users, item_vectors):
    recommendations_df = recommend.nest_recommendations(
        recommend.recommend(users, item_vectors)
    )
    expected = {"u1": [("i1", 0.122752)], "u2": [("i2", 0.494093), ("i3", 0.704571)]}
    assert_rows(recommendations_df, [("A", *row) for row in expected.items()])


def test_fallback_stops_when_category_is_exhausted(users, item_vectors, reviews, items):
    recommendations_df = recommend.recommend(
        users, item_vectors, max_distance=1.3, exclude=reviews
    )
    filled_df = recommend.fill_with_popular(
        recommendations_df, reviews, items, k=3
    ).drop("category")
    assert_rows(
        filled_df.filter("user_id IN ('u2', 'unlisted')"),
        [
            ("u2", "i1", 1, 1.231398, "content"),
            ("u2", "i4", 2, None, "popular"),
            *(("unlisted", f"i{rank}", rank, None, "popular") for rank in (1, 2, 3)),
        ],
    )


def test_join_losses_are_reported(reviews, item_vectors):
    assert collect_rows(audits.join_loss_report(reviews, item_vectors)) == [
        ("A", 8, 1, 1, 5, 2, 4, 0)
    ]


def test_normalized_tfidf_vectors_match_mllib(spark):
    texts = [
        "The Red  lamp, red ",
        "blue\tLAMP, café",
        "a the",
        "red 🎁 drill red",
        " red",
    ]
    items = table(
        spark, [("A", str(n), text) for n, text in enumerate(texts)], ITEM_SCHEMA
    )
    stages = [
        Tokenizer(),
        StopWordsRemover(),
        HashingTF(numFeatures=7),
        IDF(),
        Normalizer(),
    ]
    columns = ["combined_text", "a", "b", "c", "d", "unit"]
    for stage, input_col, output_col in zip(stages, columns, columns[1:], strict=False):
        stage.setInputCol(input_col).setOutputCol(output_col)
    expected_df = (
        Pipeline(stages=stages)
        .fit(items)
        .transform(items)
        .select("parent_asin", "unit")
    )

    actual = vectors.l2_normalize(tfidf.item_vectors(items, num_features=7))
    actual = dict(
        actual.select("parent_asin", vector_functions.to_ml_vector("vector")).collect()
    )
    for item, expected_vector in expected_df.collect():
        assert actual[item].toArray() == pytest.approx(
            expected_vector.toArray(), abs=1e-12
        )


def test_converts_dense_and_sparse_mllib_vectors(spark):
    df = spark.createDataFrame(
        [(Vectors.dense(1, 2),), (Vectors.sparse(3, {2: 5}),), (None,)]
    )
    converted_df = df.select(vector_functions.from_ml_vector("_1"))
    assert_rows(converted_df, [((2, [0, 1], [1.0, 2.0]),), ((3, [2], [5.0]),), (None,)])


def test_scaling_propagates_nulls(spark):
    rows = [((3, [1], [2.0]), 1.5), ((3, [1], [2.0]), None), (None, 2.0)]
    scaled_df = vectors.scale_vectors(
        table(spark, rows, f"vector {VECTOR_TYPE}, by double"), "by"
    )
    assert_rows(scaled_df.select("vector"), [((3, [1], [3.0]),), (None,), (None,)])


def test_sums_vectors_across_arrow_batches_and_partitions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [("hot", (9, [n % 2, 5], [1.0, (-1.0) ** n])) for n in range(200)]
    rows += [(None, (9, [1], [2.0]))] * 2 + [
        ("empty", (9, [], [])),
        ("hot", None),
        ("no", None),
    ]
    df = table(spark, rows, f"key string, vector {VECTOR_TYPE}").repartition(7)
    assert_rows(
        vectors.sum_vectors(df, ["key"], min_weight=1e-9),
        [
            ("hot", (9, [0, 1], [100.0, 100.0])),
            (None, (9, [1], [4.0])),
            ("empty", (9, [], [])),
        ],
    )


def test_user_with_many_candidates_is_scored_in_batches(spark):
    users = make_vector_clusters("u", 6, seed=4)
    items = make_vector_clusters("i", 600, seed=5)
    candidates = [(*user, item) for user in users for _, item in items]
    expected = [
        (c, u, i, brute_force.distance(users[c, u], items.get((c, i))))
        for c, u, i in candidates
    ]
    scored_df = recommend.score_candidates(
        table(spark, candidates, "category string, user_id string, parent_asin string"),
        make_vector_table(spark, users, "user_id"),
        make_vector_table(spark, items, "parent_asin"),
    )
    assert_rows(scored_df, expected)
