"""Data profiling. Only nulls count as missing values; empty strings and arrays do not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import top_level_column
from shelfwise.operators.ranking import take_first_rows
from shelfwise.operators.tables import count_by, require_columns

PREVIEW_ROWS = 5

# Item columns whose missing values have the greatest impact on downstream stages.
WATCHED_COLUMNS = ("brand", "title", "description")


def preview(
    rows: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)


def _null_pct(column: str) -> Column:
    return F.try_divide(
        100.0 * F.count_if(top_level_column(column).isNull()), F.count("*")
    )


def _aggregate_to_rows(
    rows: DataFrame, row_specs: Sequence[dict[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single scan and return one row per entry in ``row_specs``."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    ]
    return rows.agg(F.array(*structs).alias("records")).select(F.inline("records"))


def compute_missing_rates(
    rows: DataFrame, columns: Sequence[str] = WATCHED_COLUMNS
) -> DataFrame:
    """Return one row with ``<name>_missing_pct`` for each given column (null for empty input)."""
    require_columns(rows, columns)
    return rows.agg(*(_null_pct(name).alias(f"{name}_missing_pct") for name in columns))


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Return the null count and percentage for each top-level column, regardless of type."""
    row_specs = [
        {
            "column_name": F.lit(name),
            "total_rows": F.count("*"),
            "null_rows": F.count_if(top_level_column(name).isNull()),
            "null_pct": _null_pct(name),
        }
        for name in rows.columns
    ]
    return _aggregate_to_rows(rows, row_specs)


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return the position, name, type and non-null count of each top-level column."""
    row_specs = [
        {
            "position": F.lit(position),
            "column_name": F.lit(name),
            "data_type": F.lit(data_type),
            "non_null_rows": F.count(top_level_column(name)),
        }
        for position, (name, data_type) in enumerate(rows.dtypes, 1)
    ]
    return _aggregate_to_rows(rows, row_specs)


def top_categories(
    rows: DataFrame, column: str = "main_category", n: int = 10
) -> DataFrame:
    """Return a column's ``n`` most frequent values, breaking ties by value with nulls last."""
    order = [
        -F.col("row_count"),
        top_level_column(column).isNull(),
        top_level_column(column),
    ]
    return take_first_rows(count_by(rows, column), order, n).withColumnRenamed(
        "row_no", "position"
    )


def profile_table(
    rows: DataFrame,
    category_column: str = "main_category",
    watched: Sequence[str] = WATCHED_COLUMNS,
) -> DataFrame:
    """Build a report with four sections: size, schema, top categories and missing rates."""
    require_columns(rows, [category_column, *watched])
    sections = {
        "size": [
            ("rows", F.count("*"), None),
            ("columns", F.lit(len(rows.columns)), None),
        ],
        "schema": [
            (name, F.count(top_level_column(name)), dtype)
            for name, dtype in rows.dtypes
        ],
        "missing_pct": [(name, _null_pct(name), None) for name in watched],
    }
    row_specs = [
        {
            "section": F.lit(section),
            "position": F.lit(position),
            "name": F.lit(name),
            "value": value.cast("double"),
            "data_type": F.lit(data_type).cast("string"),
        }
        for section, entries in sections.items()
        for position, (name, value, data_type) in enumerate(entries, 1)
    ]
    category_rows = top_categories(rows, category_column).select(
        F.lit("top_category").alias("section"),
        "position",
        top_level_column(category_column).cast("string").alias("name"),
        F.col("row_count").cast("double").alias("value"),
    )
    return _aggregate_to_rows(rows, row_specs).unionByName(
        category_rows, allowMissingColumns=True
    )
