"""Predefined corpus queries with the signature ``(spark, data_dir)``.

They read the tables ``documents`` (``doc_id, text, source``) and ``labels`` (``doc_id, quality``),
and the tokenizer files in the directory set by TOKENIZER_DIR.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    mixing,
    quality,
    sharding,
    token_counts,
    token_store,
)
from shelfwise.llm.rules import RuleEnsemble
from shelfwise.llm.vocabularies import vocabulary_path
from shelfwise.queries.inputs import QueryInputs

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1
CONTEXT_TOKENS = 2048
SHARDS = 16


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents outside the holdout set."""
    inputs = QueryInputs(spark, data_dir)
    labels = inputs.table("labels").filter(~is_held_out())
    return quality.fit_quality_model(inputs.spread_table("documents"), labels)


def training_mixture(documents: DataFrame) -> mixing.Mixture:
    """Build a mixture with a 1.5x word budget, cyclic source weights 5, 2, 1 and up to 2 epochs."""
    return mixing.Mixture(
        documents, mixing.repeating_weights([5, 2, 1]), budget=1.5, max_epochs=2
    )


def byte_codec(spark: SparkSession) -> Callable[[], byte_bpe.Codec]:
    """Return a loader for the multilingual byte-level BPE codec."""
    return byte_bpe.load_codec(spark, vocabulary_path(BYTE_RANKS))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids; return each document's offset, length and checksum."""
    inputs = QueryInputs(spark, data_dir)
    store_path = inputs.output("tokens")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER)
    token_store.write_tokens(
        inputs.table("documents"), store_path, tokenizer_path, END_ID
    )
    return token_store.read_tokens(spark, store_path, as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("ids") / token_store.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = QueryInputs(spark, data_dir).spread_table("documents")
    return quality.score_documents(documents, quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    documents = QueryInputs(spark, data_dir).spread_table("documents")
    return jaccard_join.find_near_duplicates(documents).drop("kept", "text_hash")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the document to keep."""
    documents = QueryInputs(spark, data_dir).spread_table("documents")
    return exact_dedup.find_duplicates(documents).drop("text_hash")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return hashes of its token ids and decoded bytes."""
    documents = QueryInputs(spark, data_dir).spread_table("documents")
    return byte_bpe.round_trip(documents, byte_codec(spark)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 2,048-token context length."""
    documents = QueryInputs(spark, data_dir).spread_table("documents")
    counts = token_counts.count_tokens(documents, vocabulary_path(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, colocating identical texts.

    Adding a shard to a byte-balanced layout requires a full rebalance, so ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        QueryInputs(spark, data_dir).table("documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the training mixture and its source's target."""
    return training_mixture(
        QueryInputs(spark, data_dir).spread_table("documents")
    ).report()
