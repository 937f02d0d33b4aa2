"""Generic DataFrame transformations: column projection, null handling and counting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from shelfwise.functions.columns import top_level_column


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"The table has no column {missing}; its columns are {df.columns}."
        )


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, preserving its order."""
    return df.select(
        *(top_level_column(old).alias(new) for old, new in mapping.items())
    )


def with_constant_category(df: DataFrame) -> DataFrame:
    """Assign all rows to a single category, for use with per-category operators."""
    return df.withColumn("category", F.lit("all"))


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so that predicate pushdown cannot re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def drop_incomplete(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop the rows in which a required column is null or NaN."""
    for name in required_cols:
        # Unlike ``dropna``, ``isNotNull`` is pushed down to the Parquet scan.
        df = df.filter(top_level_column(name).isNotNull())
        if df.schema[name].dataType.typeName() in ("float", "double"):
            df = df.filter(~F.isnan(top_level_column(name)))
    return df


def fill_missing_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with empty strings in the given columns."""
    return df.fillna("", subset=list(columns))


def nullify_placeholders(df: DataFrame, placeholders: Sequence[str]) -> DataFrame:
    """Replace exact ``placeholders`` matches with null in string columns except ``category``."""
    if not placeholders:
        return df
    string_cols = [
        f.name for f in df.schema if f.dataType == StringType() and f.name != "category"
    ]
    return df.withColumns(
        {
            c: F.when(~top_level_column(c).isin(*placeholders), top_level_column(c))
            for c in string_cols
        }
    )


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to string, serialising nested values as JSON and preserving nulls."""

    def cast_to_string(field: StructField) -> Column:
        column = top_level_column(field.name)
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        value = (
            F.to_json(column, {"ignoreNullFields": "false"}) if is_nested else column
        )
        return value.cast("string").alias(field.name)

    return df.select(*map(cast_to_string, df.schema))


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the total ``row_count``."""
    return count_by(df)


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``row_count`` for each key, including null keys."""
    return df.groupBy(*map(top_level_column, keys)).agg(F.count("*").alias("row_count"))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return df.select(*keys).distinct()


def frequent_keys(df: DataFrame, *keys: str, min_count: int = 5) -> DataFrame:
    """Return the keys with at least ``min_count`` rows, along with their ``row_count``."""
    return count_by(df, *keys).filter(F.col("row_count") >= min_count)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``, with nulls first.

    Uses an aggregation instead of a window, so hot keys are reduced before the shuffle and the
    same code works as a stateful streaming aggregation.
    """
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
