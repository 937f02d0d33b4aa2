"""Hashed TF-IDF vectors of item text, with IDF weights fitted per category.

Each item row is a document. The results match those of MLlib's ``Tokenizer``,
``StopWordsRemover``, ``HashingTF`` and ``IDF`` run on one category at a time, but all categories
are fitted in one pass.
"""

import sys

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text, vectors
from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.operators.tables import frequent_keys
from shelfwise.operators.vectors import sum_vectors
from shelfwise.schemas import ITEM_KEY
from shelfwise.scratch import checkpointed, staged

NUM_FEATURES = 10_000


def tokenize_items(items_df: DataFrame) -> DataFrame:
    """Split each cleaned item row's combined text into ``tokens`` and remove stop words."""
    tokens = text.remove_stop_words(text.tokenize("combined_text"))
    return items_df.select(*ITEM_KEY, tokens.alias("tokens"))


def compute_term_frequencies(
    docs_df: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Replace ``tokens`` with ``counts``, an MLlib vector of hashed token counts."""
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="tokens", outputCol="counts"
    )
    return hashing_tf.transform(docs_df).drop("tokens")


def inverse_document_frequency(num_docs: Column, doc_freq: Column) -> Column:
    """Compute the smoothed IDF, which is 0 for a term that appears in every document."""
    return F.ln((num_docs + 1) / (doc_freq + 1))


def fit_idf(tf_df: DataFrame) -> DataFrame:
    """Fit IDF per category, returning ``documents`` and per-feature ``doc_count`` and ``idf``."""
    summary = Summarizer.metrics("numNonZeros").summary(F.col("counts"))
    doc_count = vector_to_array(summary["numNonZeros"]).cast("array<bigint>")
    idf = F.transform(
        "doc_count", lambda n: inverse_document_frequency(F.col("documents"), n)
    )
    return (
        tf_df.groupBy("category")
        .agg(F.count("*").alias("documents"), doc_count.alias("doc_count"))
        .withColumn("idf", idf)
    )


def explode_idf_weights(weights_df: DataFrame) -> DataFrame:
    """Explode fitted IDF weights into one row per category and feature."""
    features = F.posexplode(F.arrays_zip("doc_count", "idf")).alias("feature", "fit")
    return weights_df.select("category", "documents", features).select(
        "category", "feature", "documents", "fit.*"
    )


def apply_idf(tf_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Replace ``counts`` with the IDF-weighted ``vector``, dropping categories without weights.

    ``weights_df`` is scanned for its size before the join, so it should be stored or checkpointed.
    """
    idf_df = weights_df.select("category", "idf")
    (num_weights,) = idf_df.agg(F.zeroifnull(F.sum(F.size("idf")))).first()
    idf_df = broadcast_if_small(idf_df, num_weights, row_bytes=8)
    vectors_df = tf_df.withColumn("vector", vectors.from_ml_vector("counts")).drop(
        "counts"
    )
    values = F.zip_with(
        "vector.indices", "vector.values", lambda idx, tf: tf * F.col("idf")[idx]
    )
    return (
        lookup_join(vectors_df, idf_df, ["category"])
        .withColumn("vector", F.col("vector").withField("values", values))
        .drop("idf")
    )


def vectorize(tf_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Sum the TF-IDF vectors of each item's documents and drop zero weights.

    Most items have one document, so only the vectors of multi-document items are sorted and
    summed. This requires scanning ``tf_df`` several times.
    """
    duplicate_keys_df = staged(frequent_keys(tf_df, *ITEM_KEY, min_count=2))
    tfidf_df = apply_idf(tf_df, weights_df).select(*ITEM_KEY, "vector")
    single_doc_df, multi_doc_df = (
        lookup_join(tfidf_df, duplicate_keys_df, ITEM_KEY, how)
        for how in ("anti", "semi")
    )
    has_zero = F.array_contains("vector.values", 0.0)
    pruned = F.when(has_zero, vectors.prune_small_weights("vector", sys.float_info.min))
    single_doc_df = single_doc_df.withColumn(
        "vector", pruned.otherwise(F.col("vector"))
    )
    return single_doc_df.union(
        sum_vectors(multi_doc_df, ITEM_KEY, min_weight=sys.float_info.min)
    )


def fit_transform_tfidf(
    docs_df: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Fit IDF weights on tokenised documents and return each item's TF-IDF vector."""
    tf_df = checkpointed(compute_term_frequencies(docs_df, num_features))
    return vectorize(tf_df, checkpointed(fit_idf(tf_df)))


def item_vectors(items_df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Compute the unnormalised TF-IDF vector of each cleaned item, including zero vectors."""
    return fit_transform_tfidf(tokenize_items(items_df), num_features)
