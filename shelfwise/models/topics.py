"""Topic modelling of catalogue text with latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

MLlib's online optimiser samples items at random and needs a truncated vocabulary. This module uses
batch variational inference on hashed words instead: every iteration reads every word of every item,
and the model size depends only on the number of topics and features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text, vectors
from shelfwise.functions.sampling import SEED
from shelfwise.functions.sparse import SparseRows, matrix_to_arrow, chunk_slices
from shelfwise.models import matrices
from shelfwise.operators.ranking import collect_ranked, top_k
from shelfwise.operators.tfidf import compute_term_frequencies
from shelfwise.operators.vectors import sum_vectors
from shelfwise.schemas import ITEM_KEY
from shelfwise.scratch import checkpointed
from shelfwise.sources.parquet import read_parquet, write_parquet

# An item's mixture has converged when every topic's word count changes by less than this in a step.
INFERENCE_TOLERANCE_WORDS = 0.1

_WORDS_PER_GROUP = 2**13


@dataclass(frozen=True)
class TopicSettings:
    """Settings for ``k`` topics over ``width`` hashed features, each labelled by its ``top_words``.

    Training stops when an iteration improves the mean per-word log-likelihood by less than
    ``tolerance``. Apart from stop words, a word is excluded only if it has fewer than
    ``min_word_length`` characters, or its feature occurs in more than ``max_item_share`` of items.
    """

    k: int = 20
    width: int = 2**15
    top_words: int = 8
    tolerance: float = 0.02
    min_word_length: int = 1
    max_item_share: float = 1.0
    seed: int = SEED


def fit_item_topics(
    items: DataFrame, model_path: str, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit and save a topic model on cleaned items, then score them like ``infer_item_topics``."""
    documents = checkpointed(_documents(items, settings))
    bags_of_words = checkpointed(_build_bags_of_words(documents, settings))
    topics = matrices.matrix_to_dataframe(
        items.sparkSession, _fit(bags_of_words, settings)
    )
    write_parquet(
        topics.join(_top_words(documents, topics, settings), "row", "left"), model_path
    )
    return _infer_topic_mixtures(bags_of_words, model_path)


def infer_item_topics(
    items: DataFrame, model_path: str, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return each item's ``share`` of every ``topic`` in a saved model, with its ``top_words``.

    All listings of an item are included. Its shares sum to 1, and are uniform if it has no words.
    """
    return _infer_topic_mixtures(
        _build_bags_of_words(_documents(items, settings), settings), model_path
    )


def _documents(items: DataFrame, settings: TopicSettings) -> DataFrame:
    tokens = text.remove_stop_words(text.tokenize_text("combined_text"))
    tokens = F.filter(tokens, lambda token: F.length(token) >= settings.min_word_length)
    return items.select(*ITEM_KEY, tokens.alias("tokens"))


def _add_count_vectors(documents: DataFrame, settings: TopicSettings) -> DataFrame:
    term_counts = compute_term_frequencies(documents, settings.width)
    return term_counts.withColumn("vector", vectors.from_ml_vector("counts"))


def _build_bags_of_words(documents: DataFrame, settings: TopicSettings) -> DataFrame:
    return sum_vectors(_add_count_vectors(documents, settings), ITEM_KEY)


def _fit(bags_of_words: DataFrame, settings: TopicSettings) -> np.ndarray:
    """Estimate the expected topic-feature counts plus the prior; excluded features get 0."""

    def count_doc_frequencies(block: SparseRows) -> np.ndarray:
        return np.bincount(block.indices, minlength=settings.width)

    def compute_expected_counts(block: SparseRows) -> np.ndarray:
        return _infer(block, word_weights)[1]

    doc_freq = matrices.sum_over_vectors(
        bags_of_words, count_doc_frequencies, (1, settings.width)
    )
    is_used = (doc_freq > 0) & (
        doc_freq <= settings.max_item_share * bags_of_words.count()
    )
    counts = np.random.default_rng(settings.seed).gamma(
        100, 0.01, (settings.k, settings.width)
    )
    counts = counts * is_used
    log_likelihood = -math.inf
    while is_used.any():
        word_weights = _topic_word_weights(counts)
        expected_counts = matrices.sum_over_vectors(
            bags_of_words, compute_expected_counts, counts.shape
        )
        counts = (expected_counts + 1 / settings.k) * is_used
        prev_log_likelihood = log_likelihood
        word_probs = np.where(is_used, counts / counts.sum(axis=1, keepdims=True), 1)
        log_likelihood = (
            expected_counts * np.log(word_probs)
        ).sum() / expected_counts.sum()
        if log_likelihood - prev_log_likelihood < settings.tolerance:
            break
    return counts


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) with three recurrence steps and an asymptotic expansion."""
    recurrence_sum = 1 / values + 1 / (values + 1) + 1 / (values + 2)
    return (values + 2.5 + 1 / (24 * values + 60)) * np.exp(-recurrence_sum)


def _topic_word_weights(counts: np.ndarray) -> np.ndarray:
    """Return a weight matrix with one row per feature and one column per topic."""
    clipped = np.maximum(counts, 1e-300)
    return (
        _exp_digamma(clipped) / np.maximum(clipped.sum(axis=1, keepdims=True), 1)
    ).T.copy()


def _infer(
    block: SparseRows, word_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step, returning per-item topic mixtures and expected topic-feature counts."""
    k = word_weights.shape[1]
    block = block.keep(word_weights.any(axis=1)[block.indices])
    mixtures = np.empty((block.height, k))
    expected_counts = np.zeros(word_weights.shape[::-1])
    for item_indices in _bucket_by_length(block.lengths):
        rows = block.take(item_indices)
        coords = (rows.owners, rows.places)
        shape = (rows.height, rows.lengths.max())
        item_word_weights = np.zeros((*shape, k))
        counts = np.zeros(shape)
        item_word_weights[coords], counts[coords] = (
            word_weights[rows.indices],
            rows.values,
        )
        topic_weights = _converged_topic_weights(item_word_weights, counts)
        scaled_counts, topic_counts = _inference_step(
            item_word_weights, counts, topic_weights
        )
        mixtures[item_indices] = topic_counts / topic_counts.sum(axis=1, keepdims=True)
        contributions = (
            item_word_weights[coords]
            * scaled_counts[coords][:, None]
            * topic_weights[coords[0]]
        )
        for topic in range(k):
            np.add.at(expected_counts[topic], rows.indices, contributions[:, topic])
    return mixtures, expected_counts


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small batches of item indices, bucketed so padding at most doubles a batch's size."""
    order = np.argsort(lengths, kind="stable")
    _, exponents = np.frexp(lengths[order])
    for bucket in np.split(order, np.flatnonzero(np.diff(exponents)) + 1):
        yield from filter(
            len,
            (
                bucket[chunk]
                for chunk in chunk_slices(lengths[bucket], _WORDS_PER_GROUP)
            ),
        )


def _inference_step(
    item_word_weights: np.ndarray, counts: np.ndarray, topic_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one batch update, returning word counts divided by word probability, and topic counts."""
    scaled_counts = counts / (
        (item_word_weights @ topic_weights[:, :, None])[:, :, 0] + 1e-300
    )
    return (
        scaled_counts,
        1 / topic_weights.shape[1]
        + topic_weights * (scaled_counts[:, None] @ item_word_weights)[:, 0],
    )


def _converged_topic_weights(
    item_word_weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each item's topic weights from the step at which that item's mixture converges."""
    topic_counts = np.ones((len(item_word_weights), item_word_weights.shape[2]))
    final_weights, item_indices, is_active = (
        np.empty_like(topic_counts),
        np.arange(len(item_word_weights)),
        np.ones(len(item_word_weights), bool),
    )
    while len(item_indices):
        topic_weights = _exp_digamma(topic_counts)
        prev_topic_counts = topic_counts
        _, topic_counts = _inference_step(item_word_weights, counts, topic_weights)
        converged = is_active & ~(
            np.abs(topic_counts - prev_topic_counts) >= INFERENCE_TOLERANCE_WORDS
        ).any(axis=1)
        final_weights[item_indices[converged]] = topic_weights[converged]
        is_active &= ~converged
        # Dropping converged items copies the arrays, so defer it until enough have converged.
        if np.count_nonzero(is_active) < 0.75 * len(item_indices):
            item_word_weights, counts, topic_counts, item_indices, is_active = (
                values[is_active]
                for values in (
                    item_word_weights,
                    counts,
                    topic_counts,
                    item_indices,
                    is_active,
                )
            )
    return final_weights


def _top_words(
    documents: DataFrame, topics: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Return each topic's top features by weight, labelled by their most frequent word."""
    word_counts = (
        documents.select(F.explode("tokens").alias("word")).groupBy("word").count()
    )
    feature_labels = (
        _add_count_vectors(word_counts.withColumn("tokens", F.array("word")), settings)
        .groupBy(F.col("vector.indices")[0].alias("feature"))
        .agg(F.max(F.struct("count", "word"))["word"].alias("word"))
    )
    weights = topics.select("row", F.posexplode("numbers").alias("feature", "weight"))
    weights = weights.filter(F.col("weight") > 0).join(feature_labels, "feature")
    top_features = top_k(
        weights, ["row"], [F.col("weight").desc(), "word"], settings.top_words
    )
    ranked_words = collect_ranked(top_features, ["row"], {"word": "word"}, "leading")
    return ranked_words.select("row", F.col("leading.word").alias("top_words"))


def _infer_topic_mixtures(bags_of_words: DataFrame, model_path: str) -> DataFrame:
    topics = read_parquet(bags_of_words.sparkSession, model_path)
    word_weights = _topic_word_weights(matrices.dataframe_to_matrix(topics))

    @F.arrow_udf("array<double>")
    def infer_mixture(batch: pa.Array) -> pa.Array:
        return matrix_to_arrow(_infer(SparseRows.from_arrow(batch), word_weights)[0])

    # Small enough to broadcast: one row for each of the k topics.
    topic_labels = F.broadcast(
        topics.select(F.col("row").cast("int").alias("topic"), "top_words")
    )
    shares = bags_of_words.select(
        *ITEM_KEY, F.posexplode_outer(infer_mixture("vector")).alias("topic", "share")
    )
    return shares.join(topic_labels, "topic").select(
        *ITEM_KEY, "topic", "share", "top_words"
    )
