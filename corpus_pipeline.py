"""Pipeline that converts raw documents into token ids for a training mixture.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents`` and ``labels`` tables. All stages but the last return rows of ``docs`` with every
input column preserved, regardless of its name. Every stage treats null text as empty, propagates
other nulls, processes text without truncation and returns an empty table for empty input. Stages
that run Python code lower the session's Arrow batch byte limit, and ``run`` restores it.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, exact_dedup, jaccard_join, quality, queries
from shelfwise.queries.inputs import QueryInputs
from shelfwise.scratch import staged
from shelfwise.session import build_session

ARROW_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * 2**20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size so executors do not accumulate native buffers across stages."""
    spark.conf.set(ARROW_BATCH_OPTION, ARROW_BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on ``labels``. Identical texts get the same result."""
    _limit_arrow_batch_size(spark)
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    _limit_arrow_batch_size(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.75)."""
    _limit_arrow_batch_size(spark)
    return jaccard_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights."""
    return queries.training_mixture(docs).documents()


def encode_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, byte-level BPE token count and ids, and decoded text hash."""
    _limit_arrow_batch_size(spark)
    return byte_bpe.round_trip(docs, queries.byte_codec(spark)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_bytes),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = QueryInputs(spark, sf_dir).spread_table("documents")
    original_limit = spark.conf.get(ARROW_BATCH_OPTION)
    try:
        for _, stage in STAGES:
            docs = staged(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(ARROW_BATCH_OPTION, original_limit)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
