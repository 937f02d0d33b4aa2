"""Data profiling and data quality audit queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import audits, profiling, tables
from shelfwise.queries.inputs import LANDED_TABLES, QueryInputs


def profile_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the catalogue's size, schema, ten largest main categories and missing rates."""
    return profiling.profile_table(QueryInputs(spark, data_dir).table("typed_items"))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed reviews, with missing rates for the columns that cleaning requires."""
    reviews = QueryInputs(spark, data_dir).table("landed_reviews")
    return profiling.profile_table(
        reviews, "category", ["user_id", "parent_asin", "rating"]
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every catalogue column."""
    return profiling.profile_nulls(QueryInputs(spark, data_dir).table("typed_items"))


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue's missing rates for brand, title and description."""
    return profiling.compute_missing_rates(
        QueryInputs(spark, data_dir).table("typed_items")
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue's columns with their data types and value counts."""
    return profiling.describe_columns(QueryInputs(spark, data_dir).table("typed_items"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's ten largest main categories."""
    return profiling.top_categories(QueryInputs(spark, data_dir).table("typed_items"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue rows."""
    return tables.row_count(QueryInputs(spark, data_dir).table("typed_items"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five typed ratings, ordered by all columns."""
    ratings = QueryInputs(spark, data_dir).table("typed_ratings")
    return profiling.preview(ratings, order_by=ratings.columns)


def landed_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, null placeholders, empty values and unparseable numbers per landed column."""
    inputs = QueryInputs(spark, data_dir)
    review_audit, item_audit = (
        audits.audit_missing_values(inputs.table(name)).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, name in LANDED_TABLES.items()
    )
    return review_audit.union(item_audit)


def item_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate item keys, distinguishing exact duplicates from conflicting versions."""
    return audits.audit_duplicate_item_keys(
        QueryInputs(spark, data_dir).spread_table("landed_items")
    )


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reviews, users and items silently dropped when building user profiles."""
    inputs = QueryInputs(spark, data_dir)
    return audits.join_loss_report(inputs.reviews, inputs.item_vectors)
