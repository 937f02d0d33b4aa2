"""Cast and clean reviews and items. All steps are row-level transformations with no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwise.functions import numbers, text
from shelfwise.functions.json_values import parse_text_list
from shelfwise.functions.list_literals import parse_list_literal
from shelfwise.operators.ranking import take_first_rows
from shelfwise.operators.tables import (
    drop_incomplete,
    fill_missing_text,
    nullify_placeholders,
    with_pushdown_barrier,
)
from shelfwise.schemas import NULL_PLACEHOLDERS

LIST_COLUMNS = ("categories", "features", "description")

# Maximum characters of a listing's features and description to include in its combined text.
FEATURE_CHARS = 500
DESCRIPTION_CHARS = 1000

# Item columns passed through alongside the cleaned text, if present in the input.
_ITEM_ATTRIBUTE_COLUMNS = (
    "category",
    "parent_asin",
    "average_rating",
    "rating_number",
    "price",
    "store",
)


def cast_review_numbers(reviews: DataFrame) -> DataFrame:
    """Cast ``rating`` to float and ``helpful_vote`` to int, truncating toward zero."""
    return reviews.withColumns(
        {
            "rating": numbers.parse_number("rating", "float"),
            "helpful_vote": numbers.parse_truncated("helpful_vote"),
        }
    )


def clean_reviews(raw_df: DataFrame, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Cast review columns, fill missing text, and drop rows without a user, item or rating.

    Nothing is trimmed, deduplicated or range-checked, and columns without a rule pass through.
    ``null_tokens`` are placeholder strings that represent null in legacy landed data.
    """
    typed_df = cast_review_numbers(nullify_placeholders(raw_df, null_tokens))
    typed_df = with_pushdown_barrier(typed_df, "rating", F.col("rating"))
    valid_df = drop_incomplete(typed_df, ["user_id", "parent_asin", "rating"])
    return fill_missing_text(valid_df, ["title", "text"]).withColumns(
        {
            "timestamp": numbers.epoch_ms_to_timestamp("timestamp"),
            "verified_purchase": numbers.parse_boolean("verified_purchase"),
        }
    )


def rejected_reviews(raw_df: DataFrame) -> DataFrame:
    """Return the rows ``clean_reviews`` drops, unchanged, with the first matching ``reason``."""
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("parent_asin").isNull(), "missing_item")
        .when(F.col("rating").isNull(), "missing_rating")
        .when(numbers.parse_number("rating", "float").isNull(), "bad_rating")
    )
    return raw_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def cast_item_numbers(items: DataFrame) -> DataFrame:
    """Cast ``average_rating`` and ``price`` to float and round ``rating_number`` to an int."""

    def cast_to_float(name: str) -> Column:
        is_string = items.schema[name].dataType.typeName() == "string"
        return (
            numbers.parse_float_or_nan(name) if is_string else F.col(name).cast("float")
        )

    return items.withColumns(
        {
            "average_rating": cast_to_float("average_rating"),
            "rating_number": numbers.parse_rounded("rating_number"),
            "price": cast_to_float("price"),
        }
    )


def clean_items(
    raw_df: DataFrame,
    feature_chars: int | None = FEATURE_CHARS,
    description_chars: int | None = DESCRIPTION_CHARS,
    null_tokens: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop items without a key, cast numeric columns, and add ``combined_text``.

    List columns may be raw strings or arrays. A limit of ``None`` disables truncation, and ``keep``
    lists additional columns to pass through.
    """

    def flatten_column(name: str) -> Column:
        is_array = isinstance(raw_df.schema[name].dataType, ArrayType)
        return text.flatten_list_text(text.join_entries(name) if is_array else name)

    text_cols = {
        "clean_title": flatten_column("title"),
        "clean_categories": flatten_column("categories"),
        "clean_features": text.truncate_text(flatten_column("features"), feature_chars),
        "clean_description": text.truncate_text(
            flatten_column("description"), description_chars
        ),
    }
    valid_df = drop_incomplete(
        nullify_placeholders(raw_df, null_tokens), ["parent_asin"]
    )
    attribute_cols = [
        name for name in _ITEM_ATTRIBUTE_COLUMNS if name in raw_df.columns
    ]
    return (
        cast_item_numbers(valid_df)
        .withColumns(text_cols)
        .select(
            *attribute_cols,
            *text_cols,
            text.combine_text(*text_cols).alias("combined_text"),
            *keep,
        )
    )


def join_json_lists(landed_items: DataFrame) -> DataFrame:
    """Convert JSON list columns to plain text so escape sequences do not end up in tokens."""
    joined = {
        name: text.join_entries(parse_text_list(F.col(name))) for name in LIST_COLUMNS
    }
    return landed_items.withColumns(
        {name: F.coalesce(joined[name], name) for name in joined}
    )


def restore_items(
    landed_items: DataFrame, null_tokens: Sequence[str] = NULL_PLACEHOLDERS
) -> DataFrame:
    """Parse nulls, numbers and arrays from item columns serialised with Python's ``str``."""
    return nullify_placeholders(landed_items, null_tokens).select(
        "category",
        "parent_asin",
        "main_category",
        "title",
        numbers.parse_number("average_rating").alias("average_rating"),
        numbers.parse_rounded("rating_number", "bigint").alias("rating_number"),
        numbers.parse_number("price").alias("price"),
        "store",
        *(parse_list_literal(name).alias(name) for name in LIST_COLUMNS),
    )


def normalize_titles(items: DataFrame) -> DataFrame:
    """Drop items without a key or title, and add ``title_clean`` and ``title_tokens``."""
    return (
        drop_incomplete(items, ["title", "parent_asin"])
        .withColumn("title_clean", text.normalize_text("title"))
        .withColumn("title_tokens", text.split_tokens("title_clean"))
    )


def preview_title_cleaning(
    items: DataFrame, n: int = 10, width: int = 100, max_tokens: int = 5
) -> DataFrame:
    """Return the first ``n`` titles by key, before and after normalising, truncated for display."""
    titles = drop_incomplete(
        items.select("parent_asin", "title"), ["parent_asin", "title"]
    )
    return normalize_titles(
        take_first_rows(titles, ["parent_asin", "title"], n)
    ).select(
        "row_no",
        "parent_asin",
        text.truncate_text("title", width).alias("title"),
        text.truncate_text("title_clean", width).alias("title_clean"),
        F.slice("title_tokens", 1, max_tokens).alias("title_tokens"),
    )
