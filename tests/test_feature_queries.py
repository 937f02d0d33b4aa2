"""Tests for vector and profile queries on the sample data against brute-force results."""

import math
import re
from collections import Counter

from shelfwise.queries import features, quality
from shelfwise.queries.cleaning_sql import CLEAN_ITEMS
from tests import brute_force
from tests.brute_force import entries, hash_token, group_by_prefix
from tests.helpers import assert_rows


def test_item_vectors(run, expected):
    assert_rows(run(features.item_vectors), entries(expected.vectors))


def test_idf_weights_cover_every_feature(run, expected):
    idf = brute_force.fit_idf(expected.documents)
    categories = {category for category, _ in expected.vectors}
    expected_rows = [
        (c, f, *idf(c, f)) for c in categories for f in range(brute_force.WIDTH)
    ]
    assert_rows(run(features.idf_weights), expected_rows)
    assert_rows(run(features.fit_idf), [row for row in expected_rows if row[3]])


def test_tfidf_pipeline_stages(run, expected):
    idf = brute_force.fit_idf(expected.documents)
    counts = [
        (category, item, feature, float(count))
        for category, item, tokens in expected.documents
        for feature, count in Counter(map(hash_token, tokens)).items()
    ]
    assert_rows(run(features.remove_stop_words), expected.documents)
    assert_rows(run(features.term_frequencies), counts)
    assert_rows(
        run(features.apply_idf), [(c, i, f, n * idf(c, f)[2]) for c, i, f, n in counts]
    )


def test_vector_arithmetic(run, expected):
    weights = entries(expected.vectors)
    totals = Counter()
    for category, _, feature, weight in weights:
        totals[category, feature] += weight
    norms = {key: brute_force.norm(vector) for key, vector in expected.vectors.items()}
    assert_rows(
        run(features.sum_vectors), [(*key, total) for key, total in totals.items()]
    )
    assert_rows(
        run(features.l2_normalize), [(*r[:3], r[3] / norms[r[:2]]) for r in weights]
    )


def test_item_vectors_are_scaled_by_rating(run, expected):
    expected_rows = []
    for category, user, item, rating, _ in expected.reviews:
        if (vector := expected.vectors.get((category, item))) is not None:
            scaled = [rating * vector[feature] for feature in sorted(vector)]
            expected_rows.append(
                (category, user, item, rating, (10_000, sorted(vector), scaled))
            )
    assert_rows(run(features.scale_vectors), expected_rows)


def test_tokenization_preserves_text(run, expected):
    texts = expected.select("category, parent_asin, combined_text", CLEAN_ITEMS)
    expected_rows = [
        (*key, re.sub("[\t-\r]", " ", text.lower()).rstrip(" ")) for *key, text in texts
    ]
    assert_rows(
        [(*key, " ".join(tokens)) for *key, tokens in run(features.tokenize)],
        expected_rows,
    )


def test_all_profiles(run, expected):
    actual = {
        row[:2]: dict(zip(*row[2][1:], strict=True))
        for row in run(features.user_profiles)
    }
    assert_rows(entries(actual), entries(expected.profiles))


def test_sampled_profiles(run, expected):
    expected_rows = [
        row for row in entries(expected.profiles) if brute_force.is_sampled(row[1])
    ]
    assert_rows(run(features.user_profiles_sampled), expected_rows)


def test_lsh_buckets(run, expected):
    expected_rows = [
        (
            key[0],
            side,
            key[1],
            brute_force.norm(vectors[key]),
            projection,
            math.floor(projection),
        )
        for side, vectors in (("item", expected.vectors), ("user", expected.profiles))
        for key, projection in brute_force.project_vectors(vectors, table=0).items()
    ]
    assert_rows(run(features.lsh_buckets), expected_rows)


def test_hash_collisions(run, expected):
    term_counts = Counter(
        (c, token) for c, _, tokens in expected.documents for token in tokens
    )
    buckets = group_by_prefix(
        ((c, hash_token(term), -n, term) for (c, term), n in term_counts.items()), 2
    )
    expected_rows = []
    for key, terms in buckets.items():
        total = -sum(count for count, _ in terms)
        expected_rows.append(
            (*key, len(terms), total, min(terms)[1], -min(terms)[0] / total)
        )
    assert_rows(run(features.hash_collisions), expected_rows)


def test_item_keywords(run, expected):
    expected_rows = []
    for key, weights in brute_force.item_vectors(
        expected.documents, term_of=str
    ).items():
        terms = sorted(
            filter(None, weights), key=lambda term: (-round(weights[term], 9), term)
        )
        expected_rows += [
            (*key, term, rank, weights[term]) for rank, term in enumerate(terms[:5], 1)
        ]
    assert_rows(run(features.item_keywords), expected_rows)


def test_join_loss_report(run, expected):
    expected_rows = []
    for category in {row[0] for row in [*expected.reviews, *expected.vectors]}:
        items = {
            item: vector
            for (c, item), vector in expected.vectors.items()
            if c == category
        }
        reviews = [
            (user, item) for c, user, item, *_ in expected.reviews if c == category
        ]
        users = {user for user, _ in reviews}
        expected_rows.append(
            (
                category,
                len(reviews),
                sum(item not in items for _, item in reviews),
                sum(items.get(item) == {} for _, item in reviews),
                len(users),
                len(users - {user for user, item in reviews if items.get(item)}),
                len(items),
                len(set(items) - {item for _, item in reviews}),
            )
        )
    assert_rows(run(quality.join_loss_report), expected_rows)
