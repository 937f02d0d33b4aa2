"""Data quality checks for other jobs' assumptions: valid values, unique keys and lossless joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers, vectors
from shelfwise.functions.columns import top_level_column, zero_if_null
from shelfwise.operators import cleaning
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tables import distinct_keys
from shelfwise.schemas import ITEM_KEY, NULL_PLACEHOLDERS, USER_KEY

EMPTY_VALUES = ("", "[]", "{}")
NUMBER_COLUMNS = (
    "rating",
    "timestamp",
    "helpful_vote",
    "average_rating",
    "rating_number",
    "price",
)


def audit_missing_values(landed_df: DataFrame) -> DataFrame:
    """Count null, placeholder, empty and unparseable values per category and string column."""

    def count_missing(col_name: str) -> Column:
        value = top_level_column(col_name)
        unparseable_count = F.lit(None).cast("long")
        if col_name in NUMBER_COLUMNS:
            is_populated = ~value.isin(*NULL_PLACEHOLDERS, *EMPTY_VALUES)
            unparseable_count = F.count_if(
                is_populated & numbers.parse_number(value).isNull()
            )
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_if(value.isin(*NULL_PLACEHOLDERS)).alias("placeholder_rows"),
            F.count_if(value.isin(*EMPTY_VALUES)).alias("empty_rows"),
            unparseable_count.alias("unreadable_rows"),
        )

    column_stats = F.array(
        *(count_missing(name) for name in landed_df.columns if name != "category")
    )
    by_category = landed_df.groupBy("category").agg(column_stats.alias("columns"))
    return by_category.select("category", F.inline("columns"))


def audit_duplicate_item_keys(landed_items: DataFrame) -> DataFrame:
    """Count the rows, distinct row versions and distinct texts for each duplicate item key.

    Rows are hashed before the shuffle, so no listing text is sent over the network.
    """
    row_hash = F.sha2(F.to_json(F.struct("*")), 256)
    items = cleaning.clean_items(
        landed_items.withColumn("_row", row_hash), keep=["_row"]
    )
    return (
        items.groupBy(*ITEM_KEY, F.sha2("combined_text", 256))
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("_row").alias("versions")
        )
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("versions").alias("versions"),
            F.count("*").alias("text_versions"),
        )
        .filter(F.col("row_count") > 1)
    )


def join_loss_report(reviews: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Count, per category, reviews and users contributing to no profile, and unreviewed items."""
    items = item_vectors.select(
        *ITEM_KEY, vectors.is_nonzero("vector").alias("has_vector")
    )
    has_vector = F.col("has_vector")
    review_stats = (
        lookup_join(reviews, items, ITEM_KEY, "left")
        .groupBy(*USER_KEY)
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(has_vector.isNull()).alias("unknown"),
            F.count_if(~has_vector).alias("zero"),
        )
        .groupBy("category")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.sum("unknown").alias("unknown_item_reviews"),
            F.sum("zero").alias("zero_vector_reviews"),
            F.count("*").alias("user_count"),
            F.count_if(F.col("unknown") + F.col("zero") == F.col("reviews")).alias(
                "lost_users"
            ),
        )
    )
    reviewed_items = distinct_keys(reviews, *ITEM_KEY).withColumn(
        "is_reviewed", F.lit(True)
    )
    item_stats = (
        items.join(reviewed_items, list(ITEM_KEY), "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.col("is_reviewed").isNull()).alias("unreviewed_items"),
        )
    )
    report = review_stats.join(item_stats, "category", "full")
    return report.select("category", *zero_if_null(*report.columns[1:]))
