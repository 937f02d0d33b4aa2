"""Standalone jobs that transform a single file or table into a prepared table outside the lake."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import cleaning, cores, interactions, parsing
from shelfwise.operators.interactions import MIN_SUPPORT
from shelfwise.scratch import staged
from shelfwise.sources.frames import repartition_scan
from shelfwise.sources.json_lines import read_lines
from shelfwise.sources.parquet import read_parquet, write_parquet


def filter_min_support(
    spark: SparkSession,
    source: str,
    target: str,
    min_item_support: int = MIN_SUPPORT,
    min_user_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Parse plain or gzipped review lines once and write interactions that meet minimum support."""
    interactions_df = staged(
        parsing.read_interactions(repartition_scan(read_lines(spark, source)))
    )
    filtered_df = interactions.filter_min_support(
        interactions_df, min_item_support, min_user_support
    )
    return write_parquet(filtered_df, target, partition_by=["category"])


def compute_k_core(
    spark: SparkSession, source: str, target: str, k: int = MIN_SUPPORT
) -> DataFrame:
    """Write the k-core of a Parquet ratings table: every user and item has at least ``k`` rows."""
    interactions_df = interactions.to_interactions(read_parquet(spark, source))
    return write_parquet(cores.k_core(interactions_df, k), target)


def normalize_titles(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Add normalised titles and their tokens to a typed item table and write the result."""
    return write_parquet(cleaning.normalize_titles(read_parquet(spark, source)), target)
