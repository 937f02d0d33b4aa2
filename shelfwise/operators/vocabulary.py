"""Vocabulary statistics for choosing the number of hash features and extracting item keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import vectors
from shelfwise.operators import tfidf
from shelfwise.operators.ranking import top_k
from shelfwise.operators.skew import ROWS_PER_TASK, broadcast_if_small, lookup_join
from shelfwise.operators.tables import frequent_keys
from shelfwise.schemas import ITEM_KEY
from shelfwise.scratch import create_scratch_dir, staged
from shelfwise.sources.parquet import write_chunked

# Maximum number of term weights to broadcast, for any vocabulary size. Does not affect results.
COMMON_TERMS = 200_000


def _count_terms(docs_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``occurrences`` and document frequency (``holding``) per key and non-empty term.

    Each document is exploded twice, once with all its tokens and once with its distinct tokens, so
    no document ID is needed and duplicate rows count as separate documents.
    """
    tokens = F.array_remove("tokens", "")
    token_lists = F.posexplode(F.array(tokens, F.array_distinct(tokens))).alias(
        "is_distinct", "terms"
    )
    return (
        docs_df.select(*keys, token_lists)
        .select(*keys, "is_distinct", F.explode("terms").alias("term"))
        .groupBy(*keys, "term")
        .agg(
            F.count_if(F.col("is_distinct") == 0).alias("occurrences"),
            F.count_if(F.col("is_distinct") == 1).alias("holding"),
        )
    )


def _count_document_terms(docs_df: DataFrame) -> DataFrame:
    """Count terms per document like ``_count_terms``, by run-length encoding its sorted tokens."""
    tokens, starts = F.col("tokens"), F.col("starts")

    def is_run_start(idx: Column) -> Column:
        return (idx == 0) | ~tokens[idx].eqNullSafe(F.get(tokens, idx - 1))

    def encode_run(start: Column, run_idx: Column) -> Column:
        end = F.coalesce(F.get(starts, run_idx + 1), F.size(tokens))
        return F.struct(tokens[start].alias("term"), (end - start).alias("occurrences"))

    return (
        docs_df.withColumn("tokens", F.sort_array(F.array_remove(tokens, "")))
        .withColumn(
            "starts", F.filter(F.transform(tokens, lambda _, idx: idx), is_run_start)
        )
        .select(
            *ITEM_KEY,
            F.inline(F.transform(starts, encode_run)),
            F.lit(1).alias("holding"),
        )
    )


def _count_item_terms(docs_df: DataFrame) -> DataFrame:
    """Count terms per item like ``_count_terms``, shuffling only those of multi-document items."""
    duplicate_keys_df = staged(frequent_keys(docs_df, *ITEM_KEY, min_count=2))
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df, duplicate_keys_df.count())
    single_doc_df, multi_doc_df = (
        lookup_join(docs_df, duplicate_keys_df, ITEM_KEY, how)
        for how in ("anti", "semi")
    )
    return _count_document_terms(single_doc_df).unionByName(
        _count_terms(multi_doc_df, list(ITEM_KEY))
    )


def _with_idf(counts_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Add each term's ``idf``, broadcasting common terms so that most rows avoid a shuffle.

    A term is common if it accounts for at least ``1 / COMMON_TERMS`` of the total document
    frequency (``holding``), which limits the broadcast to ``COMMON_TERMS`` rows.
    """
    join_keys = ["category", "term"]
    (total_doc_freq,) = weights_df.agg(F.zeroifnull(F.sum("holding"))).first()
    is_common = F.col("holding") >= total_doc_freq / COMMON_TERMS
    common_df = F.broadcast(weights_df.filter(is_common).drop("holding"))
    rare_df = weights_df.filter(~is_common).drop("holding")
    unmatched_df = lookup_join(counts_df, common_df, join_keys, "anti")
    return lookup_join(counts_df, common_df, join_keys).unionByName(
        lookup_join(unmatched_df, rare_df, join_keys)
    )


def build_title_vocabulary(titles_df: DataFrame) -> DataFrame:
    """Return occurrence, title and item counts for each token in the normalised titles."""
    docs_df = titles_df.withColumnRenamed("title_tokens", "tokens")
    return (
        _count_terms(docs_df, ["parent_asin"])
        .groupBy(F.col("term").alias("token"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("holding").alias("title_count"),
            F.count("*").alias("item_count"),
        )
    )


def extract_item_keywords(docs_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each item's top ``k`` terms by TF-IDF weight, without feature hashing."""
    # Counts compress so well that unchunked files would give a ranking task too many rows to sort.
    scratch_dir = create_scratch_dir(docs_df.sparkSession, "counts")
    counts_df = write_chunked(_count_item_terms(docs_df), scratch_dir, ROWS_PER_TASK)
    num_docs_df = docs_df.groupBy("category").agg(F.count("*").alias("documents"))
    doc_freq_df = counts_df.groupBy("category", "term").agg(
        F.sum("holding").alias("holding")
    )
    idf = tfidf.inverse_document_frequency(F.col("documents"), F.col("holding")).alias(
        "idf"
    )
    weights_df = lookup_join(
        doc_freq_df, F.broadcast(num_docs_df), ["category"]
    ).select(*doc_freq_df.columns, idf)
    tfidf_df = (
        _with_idf(counts_df, staged(weights_df))
        .withColumn("weight", F.col("occurrences") * F.col("idf"))
        .filter(F.col("weight") > 0)
    )
    ranked_df = top_k(tfidf_df, ITEM_KEY, [F.round("weight", 9).desc(), "term"], k)
    return ranked_df.select(*ITEM_KEY, "term", "rank", "weight")


def count_hash_collisions(
    docs_df: DataFrame, num_features: int = tfidf.NUM_FEATURES
) -> DataFrame:
    """Count the terms hashed to each used feature, and report the most frequent and its share."""
    terms_df = (
        docs_df.select("category", F.explode_outer("tokens").alias("term"))
        .filter(F.col("term").isNotNull())
        .groupBy("category", "term")
        .agg(F.count("*").alias("uses"))
    )
    hashed_df = tfidf.compute_term_frequencies(
        terms_df.withColumn("tokens", F.array("term")), num_features
    )
    feature = vectors.from_ml_vector("counts")["indices"][0]
    return hashed_df.groupBy("category", feature.alias("feature")).agg(
        F.count("*").alias("term_count"),
        F.sum("uses").alias("occurrences"),
        F.min(F.struct(-F.col("uses"), "term"))["term"].alias("top_term"),
        (F.max("uses") / F.sum("uses")).alias("top_share"),
    )
