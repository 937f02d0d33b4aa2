"""A document quality classifier that learns rules from document-level text statistics only."""

import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import slice_by_size, to_utf8_bytes
from shelfwise.llm.documents import doc_id, text, text_hash, row_as_struct
from shelfwise.llm.rules import RuleEnsemble, fit_rules

MAX_EXAMPLES = 20_000

# Rejecting a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_SCORE = 0.3

# Long texts naturally repeat words, so distinct words are counted per window of this many words.
WINDOW_WORDS = 200

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "sentence_mark", "symbol")
SENTENCE_MARKS = ".,;:?!'\"()-"
STATISTICS = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "words_per_line",
)


def text_statistics(text_col: Column) -> Column:
    """Compute a struct of ``STATISTICS`` for a non-null text column. All are 0 for empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        class_lookup = np.array(
            [
                CHARACTER_CLASSES.index(_classify_character(chr(code)))
                for code in range(2**16)
            ]
        )
        for texts in batches:
            rows = [
                _compute_statistics(raw, class_lookup)
                for chunk in slice_by_size(texts)
                for raw in to_utf8_bytes(texts[chunk])
            ]
            columns = np.array(rows, np.float64).reshape(-1, len(STATISTICS)).T
            yield pa.StructArray.from_arrays(list(columns), STATISTICS)

    return extract_features(text_col)


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in SENTENCE_MARKS:
        return "sentence_mark"
    if character.isupper():
        return "capital"
    class_by_category = {"L": "letter", "M": "letter", "N": "digit"}
    return class_by_category.get(unicodedata.category(character)[0], "symbol")


def _compute_statistics(content: bytes, class_lookup: np.ndarray) -> list[float]:
    """Compute the statistics for one text. Code points beyond ``class_lookup`` count as symbols."""
    code_points = np.frombuffer(
        content.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    class_counts = np.bincount(
        class_lookup.take(code_points, mode="clip"), minlength=len(CHARACTER_CLASSES)
    )
    words = content.lower().split()
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    windows = (
        words[start : start + WINDOW_WORDS]
        for start in range(0, len(words), WINDOW_WORDS)
    )
    n_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    lines = [line for line in content.splitlines() if line.strip()]
    return [
        *(class_counts / max(len(code_points), 1)),
        len(words),
        (len(code_points) - class_counts[CHARACTER_CLASSES.index("space")]) / n_words,
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
        sum(len(set(window)) for window in windows) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(len(words) - 2, 0) - n_distinct_trigrams) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        len(words) / max(len(lines), 1),
    ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> RuleEnsemble:
    """Train the classifier on ``labels`` of ``(doc_id, quality)``, where 1 is good and 0 is poor.

    Up to ``max_examples`` labels are sampled by ``doc_id`` hash and broadcast, and their documents'
    statistics are collected to the driver. Null, unmatched and conflicting labels are dropped, and
    rows are deduplicated. With no training examples, every text scores 0.5.
    """
    examples = (
        labels.filter(F.col("quality").cast("int").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg(F.col("quality").cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select(doc_id()), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    training_data = (
        documents.select(doc_id(), text())
        .join(F.broadcast(examples), "doc_id")
        .select(
            "draw",
            text_hash(),
            "label",
            text_statistics(F.col("text")).alias("statistics"),
        )
        .select("draw", "text_hash", "label", "statistics.*")
        .distinct()
        .orderBy("draw", "text_hash")
        .limit(max_examples)
        .toArrow()
    )
    features = {name: training_data[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, training_data["label"].to_numpy(), seed=seed)


def score_documents(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each ``doc_id`` and its ``score`` (probability of good quality), without a shuffle."""
    return _add_scores(documents, model, doc_id())


def filter_by_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``."""
    scored = _add_scores(documents, model, row_as_struct(documents))
    return scored.filter(F.col("score") >= min_score).select("row.*")


def _add_scores(
    documents: DataFrame, model: RuleEnsemble, passthrough_col: Column
) -> DataFrame:
    features = documents.select(
        passthrough_col, text_statistics(text()).alias("statistics")
    )
    return features.withColumn("score", model.probability(F.col("statistics"))).drop(
        "statistics"
    )
