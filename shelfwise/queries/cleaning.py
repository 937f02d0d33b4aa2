"""Queries for casting and cleaning reviews and items, end to end and as individual steps."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.functions import numbers, text
from shelfwise.operators import cleaning, tables
from shelfwise.plans import preparation, stages
from shelfwise.queries.inputs import QueryInputs
from shelfwise.schemas import ITEM_KEY, PAIR_KEY, NULL_PLACEHOLDERS, REVIEW_COLUMNS


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast landed reviews, drop incomplete rows, then write the result and read it back."""
    return stages.clean_reviews(QueryInputs(spark, data_dir).lake).select(
        *REVIEW_COLUMNS
    )


def clean_reviews_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews, treating "None" and "nan" as null so they are not kept as user IDs."""
    landed_df = QueryInputs(spark, data_dir).table("landed_reviews")
    return cleaning.clean_reviews(landed_df, NULL_PLACEHOLDERS).select(*REVIEW_COLUMNS)


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed reviews for repair and return them with rejection reasons."""
    return stages.quarantine_reviews(QueryInputs(spark, data_dir).lake).select(
        *REVIEW_COLUMNS, "reason"
    )


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast landed items, build their combined text, then write and return the result."""
    return stages.clean_items(QueryInputs(spark, data_dir).lake)


def clean_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed catalogue, whose lists are array columns, and build its combined text."""
    return cleaning.clean_items(QueryInputs(spark, data_dir).table("typed_items"))


def restore_landed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all-string items to a typed schema, restoring nulls, numbers and arrays."""
    return stages.migrate_legacy_items(QueryInputs(spark, data_dir).lake)


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue with normalized lowercase titles, and return the titles and tokens."""
    inputs = QueryInputs(spark, data_dir)
    normalized_df = preparation.normalize_titles(
        spark, inputs.path("typed_items"), inputs.output("titles")
    )
    return normalized_df.select("parent_asin", "title", "title_clean", "title_tokens")


def cleaning_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten titles before and after normalization for manual inspection."""
    return cleaning.preview_title_cleaning(
        QueryInputs(spark, data_dir).table("typed_items")
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed ratings with a missing user, item or rating."""
    ratings = QueryInputs(spark, data_dir).table("typed_ratings")
    return tables.drop_incomplete(ratings, ["user_id", "parent_asin", "rating"])


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing titles and bodies of landed reviews with empty strings."""
    reviews = (
        QueryInputs(spark, data_dir)
        .table("landed_reviews")
        .select(*PAIR_KEY, "title", "text")
    )
    return tables.fill_missing_text(reviews, ["title", "text"])


def cast_review_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each landed review's rating and votes to numeric types, or null if unparseable."""
    typed_df = cleaning.cast_review_numbers(
        QueryInputs(spark, data_dir).table("landed_reviews")
    )
    return typed_df.select(*PAIR_KEY, "rating", "helpful_vote")


def cast_item_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each landed item's listed average rating, rating count and price to numeric types."""
    typed_df = cleaning.cast_item_numbers(
        QueryInputs(spark, data_dir).table("landed_items")
    )
    return typed_df.select(*ITEM_KEY, "average_rating", "rating_number", "price")


def parse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed review's ``verified_purchase`` as a boolean."""
    is_verified = numbers.parse_boolean("verified_purchase").alias("verified_purchase")
    return (
        QueryInputs(spark, data_dir)
        .table("landed_reviews")
        .select(*PAIR_KEY, is_verified)
    )


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each landed review's epoch milliseconds to a timestamp with second precision."""
    reviewed_at = numbers.epoch_ms_to_timestamp("timestamp").alias("timestamp")
    return (
        QueryInputs(spark, data_dir)
        .table("landed_reviews")
        .select(*PAIR_KEY, reviewed_at)
    )


def _select_item_text(
    spark: SparkSession, data_dir: str, text_expr: Column
) -> DataFrame:
    return (
        QueryInputs(spark, data_dir)
        .table("landed_items")
        .select(*ITEM_KEY, text_expr.alias("text"))
    )


def flatten_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip list brackets and quotes from each landed description."""
    return _select_item_text(spark, data_dir, text.flatten_list_text("description"))


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each item's feature bullets to the length used in its combined text."""
    features = text.flatten_list_text("features")
    return _select_item_text(
        spark, data_dir, text.truncate_text(features, cleaning.FEATURE_CHARS)
    )


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each landed item's title, categories, features and description, untruncated."""
    text_columns = map(text.flatten_list_text, ("title", *cleaning.LIST_COLUMNS))
    return _select_item_text(spark, data_dir, text.combine_text(*text_columns))


def _transform_titles(
    spark: SparkSession, data_dir: str, transform: Callable[[str], Column]
) -> DataFrame:
    items = QueryInputs(spark, data_dir).table("typed_items")
    return items.select("parent_asin", "title", transform("title").alias("result"))


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each catalogue title."""
    return _transform_titles(spark, data_dir, text.lowercase)


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace HTML tags in each catalogue title with spaces."""
    return _transform_titles(spark, data_dir, text.strip_tags)


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each catalogue title and replace its symbols with spaces."""
    return _transform_titles(
        spark, data_dir, lambda title: text.strip_symbols(text.lowercase(title))
    )


def squeeze_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each catalogue title to a single space."""
    return _transform_titles(spark, data_dir, text.collapse_whitespace)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalogue title into tokens on spaces."""
    return _transform_titles(spark, data_dir, text.split_tokens)
