"""Brute-force reference implementation of the recommender, using dicts and dense matrices."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np

from shelfwise.functions.text import english_stop_words

WIDTH = 10_000
_WORD = 2**32


def murmur3(data, seed=42):
    """Return the MurmurHash3 (x86, 32-bit) hash as a signed integer."""

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) % _WORD

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        mixed = int.from_bytes(block, "little") * 0xCC9E2D51 % _WORD
        state ^= rotate_left(mixed, 15) * 0x1B873593 % _WORD
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % _WORD
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % _WORD
    return state - _WORD * (state >= 2**31)


def hash_token(token):
    return murmur3(token.encode()) % WIDTH


def md5_prefix(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def is_sampled(key):
    return md5_prefix(f"42:{key}") % 10_000 < 2000


def tokenize(text):
    tokens = re.split("[ \t\n\v\f\r]", text.lower())
    while tokens and not tokens[-1]:
        tokens.pop()
    stop_words = set(english_stop_words())
    return [token for token in tokens if token not in stop_words]


def fit_idf(documents, term_of=hash_token):
    """Return a function mapping a category and term to ``(doc_count, doc_freq, idf)``."""
    doc_counts = Counter(category for category, _, _ in documents)
    doc_freqs = Counter(
        (c, term) for c, _, tokens in documents for term in set(map(term_of, tokens))
    )
    return lambda c, term: (
        doc_counts[c],
        doc_freqs[c, term],
        math.log((doc_counts[c] + 1) / (doc_freqs[c, term] + 1)),
    )


def item_vectors(documents, term_of=hash_token, idf=None):
    """Build ``{(category, item): {term: weight}}`` from ``(category, item, tokens)`` documents."""
    idf = idf or fit_idf(documents, term_of)
    vectors = defaultdict(Counter)
    for category, item, tokens in documents:
        vector = vectors[category, item]
        for term in map(term_of, tokens):
            vector[term] += idf(category, term)[2]
    return {key: dict(+vector) for key, vector in vectors.items()}


def profiles(reviews, vectors, neutral=0.0):
    """Build ``{(category, user): {feature: weight}}`` profiles from reviews.

    Each review is a ``(category, user, item, rating, ...)`` tuple.
    """
    sums = defaultdict(Counter)
    for category, user, item, rating, *_ in reviews:
        for feature, weight in vectors.get((category, item), {}).items():
            sums[category, user][feature] += (rating - neutral) * weight
    return {
        key: {f: w for f, w in total.items() if abs(w) >= 1e-9}
        for key, total in sums.items()
    }


def entries(vectors):
    return [
        (*key, *entry) for key, vector in vectors.items() for entry in vector.items()
    ]


def dot(left, right):
    return sum(weight * right.get(feature, 0.0) for feature, weight in left.items())


def norm(vector):
    return math.sqrt(dot(vector, vector))


def distance(left, right):
    if not left or not right:
        return None
    return round(
        math.sqrt(max(0.0, 2 - 2 * dot(left, right) / norm(left) / norm(right))), 6
    )


def unit_matrix(vectors, category):
    """Return the ids and the L2-normalized matrix of a category's non-zero vectors."""
    ids = [
        vector_id
        for (c, vector_id), vector in vectors.items()
        if c == category and vector
    ]
    matrix = np.zeros((len(ids), WIDTH))
    for row, vector_id in zip(matrix, ids, strict=True):
        row[list(vectors[category, vector_id])] = list(
            vectors[category, vector_id].values()
        )
        row /= np.linalg.norm(row)
    return ids, matrix


def find_close_pairs(queries, targets, cutoff=1.0):
    """Compare all pairs and return each ``(category, query, target, distance)`` below ``cutoff``."""
    pairs = []
    for category in {category for category, _ in queries}:
        query_ids, left = unit_matrix(queries, category)
        target_ids, right = unit_matrix(targets, category)
        distances = np.sqrt(np.maximum(2 - 2 * left @ right.T, 0)).round(6)
        for q, t in np.argwhere(distances < cutoff):
            pairs.append(
                (category, query_ids[q], target_ids[t], float(distances[q, t]))
            )
    return pairs


def group_by_prefix(rows, key_length):
    """Group rows by their first ``key_length`` values, removing that key from each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:key_length])].append(tuple(row[key_length:]))
    return groups


def top(pairs, k=10, skip=frozenset()):
    """Return each query's top-k ``(category, query, target, rank, distance)``, excluding ``skip``."""
    by_query = group_by_prefix((pair for pair in pairs if pair[:3] not in skip), 2)
    return [
        (*query, target, rank, dist)
        for query, neighbors in by_query.items()
        for rank, (target, dist) in enumerate(
            sorted(neighbors, key=lambda pair: pair[::-1])[:k], 1
        )
    ]


def drop_self_pairs(pairs):
    return [pair for pair in pairs if pair[1] != pair[2]]


def project_vectors(vectors, table):
    """Normalize each non-zero vector and project it onto a hash table's random direction."""
    direction = {f: md5_prefix(f"42:{table}:{f}") / _WORD - 0.5 for f in range(WIDTH)}
    direction_norm = norm(direction)
    return {
        key: dot(v, direction) / norm(v) / direction_norm
        for key, v in vectors.items()
        if v
    }


def connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        small, large = sorted(
            (components.setdefault(n, {n}) for n in (src, dst)), key=len
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return components
