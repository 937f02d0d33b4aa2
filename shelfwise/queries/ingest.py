"""Queries for ingesting source files into the lake and inspecting the landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import discovery, parsing, tables
from shelfwise.parallel import run_in_parallel
from shelfwise.plans import catalogue, conversion, landing
from shelfwise.queries.inputs import LANDED_TABLES, LINE_TABLES, QueryInputs
from shelfwise.schemas import (
    ITEM_SCHEMA,
    META,
    OTHER_FIELDS,
    REVIEW,
    REVIEW_COLUMNS,
    REVIEW_SCHEMA,
)
from shelfwise.sources import json_lines, lake, parquet
from shelfwise.sources.lake import LANDED, Dataset, Lake


def land_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the planned datasets from JSONL files and report the status of each."""
    inputs = QueryInputs(spark, data_dir)
    source = inputs.delivery(REVIEW, META)
    plan = inputs.table("landing_plan")
    report = landing.run_landing_plan(spark, source, inputs.output("lake"), plan)
    return report.select("category", "kind", "status", "landed_rows", "rejected_lines")


def _land_kind(inputs: QueryInputs, kind: str) -> DataFrame:
    landed_df = landing.land(
        Lake(inputs.spark, inputs.output("lake")), inputs.delivery(kind), kind
    )
    return landed_df.drop(OTHER_FIELDS)


def land_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all review lines as all-string Parquet and return the declared fields as stored."""
    return _land_kind(QueryInputs(spark, data_dir), REVIEW)


def land_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all item lines as all-string Parquet, with arrays and objects serialized as JSON."""
    return _land_kind(QueryInputs(spark, data_dir), META)


def land_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all lines with one string column per field and extract each stored row's fields."""
    inputs = QueryInputs(spark, data_dir)
    source = inputs.delivery(REVIEW, META)
    target_lake = Lake(spark, inputs.output("lake"))

    def land_and_extract_fields(kind: str) -> DataFrame:
        fields = discovery.extract_text_fields(
            landing.land_all_fields(target_lake, source, kind)
        )
        return fields.select(F.lit(kind).alias("kind"), "*")

    reviews, items = run_in_parallel(spark, land_and_extract_fields, LINE_TABLES)
    return reviews.union(items)


def ingest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all source datasets, regardless of the landing plan, and count the rows in each."""

    def land_and_count(kind: str) -> DataFrame:
        landed_df = _land_kind(QueryInputs(spark, data_dir), kind).withColumn(
            "kind", F.lit(kind)
        )
        return tables.count_by(landed_df, "category", "kind")

    reviews, items = run_in_parallel(spark, land_and_count, LINE_TABLES)
    return reviews.union(items)


def preview_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows per landed dataset as JSON, to verify it is readable and spot-check it."""
    return landing.preview_landed(QueryInputs(spark, data_dir).lake)


def read_category(
    spark: SparkSession, data_dir: str, category: str = "Workshop_and_Yard"
) -> DataFrame:
    """Write both landed tables partitioned by category and read one partition of the reviews."""
    inputs = QueryInputs(spark, data_dir)
    target_lake = Lake(spark, inputs.output("lake"))
    outputs = [
        (Dataset(LANDED, kind), inputs.table(name))
        for kind, name in LANDED_TABLES.items()
    ]
    run_in_parallel(spark, lambda output: target_lake.write(*output), outputs)
    return lake.read_category(spark, target_lake.root, LANDED, REVIEW, category).select(
        *REVIEW_COLUMNS
    )


def convert_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the item lines to a typed, nested table, quarantining malformed lines."""
    inputs = QueryInputs(spark, data_dir)
    return conversion.convert_lines(
        spark, inputs.delivery(META), inputs.output("items"), ITEM_SCHEMA
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the item lines, then reconcile source and output counts per category."""
    inputs = QueryInputs(spark, data_dir)
    source = inputs.delivery(META)
    target = inputs.output("items")
    conversion.convert_lines(spark, source, target, ITEM_SCHEMA)
    return conversion.reconcile_counts(spark, source, target)


def jsonl_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the item lines with an inferred schema, which keeps unknown and mistyped fields."""
    inputs = QueryInputs(spark, data_dir)
    return conversion.convert_lines(
        spark, inputs.delivery(META), inputs.output("items")
    )


def prepare_catalogue_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert, validate and profile item lines with an inferred schema; return those with titles."""
    inputs = QueryInputs(spark, data_dir)
    catalogue_df = catalogue.prepare_catalogue(
        spark, inputs.delivery(META), inputs.output("catalogue")
    )
    item_key = discovery.to_source_text(
        F.col("parent_asin"), catalogue_df.schema["parent_asin"].dataType
    )
    return catalogue_df.select(
        "category",
        item_key.alias("parent_asin"),
        "title_clean",
        "title_tokens",
        discovery.to_source_json(catalogue_df).alias("record"),
    )


def read_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews that match the schema directly from gzipped JSONL files."""
    source = QueryInputs(spark, data_dir).delivery(REVIEW, compression="gzip")
    return json_lines.read_jsonl(spark, source, REVIEW_SCHEMA)


def infer_line_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source fields and their JSON types to detect schema drift and type conflicts."""
    inputs = QueryInputs(spark, data_dir)
    reviews, items = (
        inputs.spread_table(name).withColumn("kind", F.lit(kind))
        for kind, name in LINE_TABLES.items()
    )
    return parsing.profile_field_types(reviews.unionByName(items), ["kind", "category"])


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed catalogue as stored, including nested columns."""
    return QueryInputs(spark, data_dir).table("typed_items")


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed catalogue to a new Parquet table and read it back."""
    inputs = QueryInputs(spark, data_dir)
    return parquet.write_parquet(inputs.table("typed_items"), inputs.output("items"))


def write_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed ratings with at most 100,000 rows per file and read them back."""
    inputs = QueryInputs(spark, data_dir)
    return parquet.write_chunked(
        inputs.table("typed_ratings"), inputs.output("ratings")
    )


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the typed catalogue to the all-string landing format, preserving nulls."""
    return tables.stringify_columns(QueryInputs(spark, data_dir).table("typed_items"))
