"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def top_level_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once, regardless of how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def zero_if_null(*names: str) -> list[Column]:
    """Replace nulls with zero in the named count columns, typically after an outer join."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in names]
