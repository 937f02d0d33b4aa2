"""Number, boolean and timestamp parsing for dirty text. Bad input gives null, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName, as_column

# Decimal number with optional sign, fraction and exponent. Spark's cast alone also accepts "1.5f",
# "0x1p3" and "Infinity".
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# The only strings that parse as true.
TRUE_VALUES = ("TRUE", "true", "True")

# Epoch seconds for the start of year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

SECONDS_PER_DAY = 86_400


def is_finite(column: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(column) < math.inf


def parse_number(column: ColumnOrName, data_type: str = "double") -> Column:
    """Parse text as a finite double or float."""
    text = as_column(column).cast("string")
    number = text.try_cast(data_type)
    return F.when(text.rlike(NUMBER_PATTERN) & is_finite(number), number)


def parse_float_or_nan(column: ColumnOrName) -> Column:
    """Parse a float with ``parse_number``, also accepting "nan" (case-insensitive) as NaN."""
    text = as_column(column).cast("string")
    nan = F.when(text.rlike(r"\A *(?i:nan) *\z"), F.lit(math.nan).cast("float"))
    return F.coalesce(parse_number(text, "float"), nan)


def parse_truncated(column: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero to an int: "12.7" gives 12."""
    return parse_number(column).try_cast("int")


def parse_rounded(column: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a number and round it half away from zero to an int or bigint: "12.7" gives 13."""
    text = as_column(column).cast("string")
    magnitude = F.abs(parse_number(text))
    # A decimal keeps all 19 digits of a bigint; the double only guards against extreme exponents.
    rounded = text.try_cast("decimal(38,0)")
    return (
        F.when(magnitude < 0.1, 0).when(magnitude < 1e19, rounded).try_cast(data_type)
    )


def parse_boolean(column: ColumnOrName) -> Column:
    """Return true for ``TRUE_VALUES`` and false otherwise, including for null, "yes" and "1"."""
    return F.coalesce(as_column(column).cast("string").isin(*TRUE_VALUES), F.lit(False))


def epoch_ms_to_timestamp(column: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a second-precision timestamp; null outside years 1 to 9999."""
    text = as_column(column).cast("string")
    seconds = (text.try_cast("double") / 1000).try_cast("bigint")
    is_valid = text.rlike(NUMBER_PATTERN) & seconds.between(
        MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
    )
    return F.when(is_valid, F.timestamp_seconds(seconds))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
