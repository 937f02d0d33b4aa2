"""Lossless schema inference and parsing for JSON lines with no fields known in advance.

The schema is inferred from all lines. Each task aggregates its values to one row per field, and
only those rows are shuffled and collected. Column names come from ``functions.field_names``.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelfwise.functions import json_values
from shelfwise.functions.columns import evaluate_once, top_level_column
from shelfwise.functions.field_names import (
    ADDED_COLUMNS,
    column_name,
    to_field_name,
    restore_field_names,
)
from shelfwise.operators.parsing import line_status, drop_loaded_raw_text
from shelfwise.operators.tables import with_pushdown_barrier
from shelfwise.scratch import staged

# Input with more fields is rejected: it likely uses ids as field names and is too wide for a table.
MAX_FIELDS = 20_000

# Arrays and objects nested deeper than this are kept as JSON strings.
MAX_DEPTH = 24

_DECIMAL_DIGITS = 38
_EMPTY_OBJECT = MapType(StringType(), StringType())

# The field names leading to a value, with ``None`` denoting an array element.
Path = tuple[str | None, ...]


def parse_json_fields(lines: DataFrame) -> DataFrame:
    """Parse lines into ``line_status`` and ``members``, staged so the source is read only once."""
    parsed = with_pushdown_barrier(
        lines, "members", json_values.read_members(F.col("raw_line"))
    )
    status = line_status(F.col("members").isNotNull())
    return staged(drop_loaded_raw_text(parsed.withColumn("line_status", status)))


def infer_string_schema(
    parsed: DataFrame, required_fields: Sequence[str]
) -> StructType:
    """Infer an all-string schema of the top-level fields, always including ``required_fields``."""
    field_rows = _collect_fields(parsed.select(F.explode("members.name")).distinct())
    return _record(
        dict.fromkeys(
            [*required_fields, *(name for (name,) in field_rows)], StringType()
        )
    )


def infer_typed_schema(
    parsed: DataFrame, required_fields: Sequence[str], max_depth: int = MAX_DEPTH
) -> StructType:
    """Infer a nested schema that fits every value, using one pass per nesting level.

    Numbers use the first of bigint, double and decimal that is lossless. A field with no such type,
    or with mixed JSON types, falls back to string: non-string values are kept as JSON text.
    """
    values = parsed.select(F.inline("members")).select(
        F.array("name").alias("path"), "value"
    )
    summaries_by_parent: dict[Path, list[Row]] = defaultdict(list)
    for depth in range(1, max_depth + 1):
        summaries = _collect_fields(_summarize_paths(values))
        for summary in summaries:
            summaries_by_parent[tuple(summary.path[:-1])].append(summary)
        if depth == max_depth or not any(
            s.types in (["object"], ["array"]) for s in summaries
        ):
            break
        values = staged(_explode_children(values))

    def infer_child_types(path: Path) -> dict[str | None, DataType]:
        return {
            summary.path[-1]: infer_type(summary)
            for summary in summaries_by_parent[path]
        }

    def infer_type(summary: Row) -> DataType:
        path = tuple(summary.path)
        match sorted(summary.types):
            case ["object"] if len(path) < max_depth:
                return (
                    _record(infer_child_types(path))
                    if summaries_by_parent[path]
                    else _EMPTY_OBJECT
                )
            case ["array"] if len(path) < max_depth:
                return ArrayType(infer_child_types(path).get(None, StringType()))
            case ["boolean"]:
                return BooleanType()
            case ["integer"] | ["number"] | ["integer", "number"]:
                return _infer_numeric_type(summary)
        return StringType()

    return _record(dict.fromkeys(required_fields, StringType()) | infer_child_types(()))


def apply_schema(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per JSON object, with its ``category`` and the columns of ``schema``."""
    objects = parsed.filter(F.col("members").isNotNull())
    member_maps = with_pushdown_barrier(
        objects, "members", F.map_from_entries("members")
    )
    return member_maps.select("category", *_fields(F.col("members"), schema))


def extract_text_fields(landed_df: DataFrame) -> DataFrame:
    """Extract non-null fields of all-string rows as sorted ``field_names`` and ``field_values``."""
    fields = (
        F.struct(
            F.lit(to_field_name(column)).alias("name"),
            top_level_column(column).alias("value"),
        )
        for column in sorted(_source_schema(landed_df).names, key=to_field_name)
    )
    non_null_fields = F.filter(
        F.array(*fields), lambda field: field["value"].isNotNull()
    )
    return landed_df.select(
        "category",
        non_null_fields["name"].alias("field_names"),
        non_null_fields["value"].alias("field_values"),
    )


def to_source_json(stored_df: DataFrame) -> Column:
    """Serialise a stored row to JSON with source field names, excluding columns added by jobs."""
    schema = _source_schema(stored_df)
    return to_source_text(F.struct(*map(top_level_column, schema.names)), schema)


def to_source_text(value: Column, stored_type: DataType) -> Column:
    """Convert a stored value to a string. Complex types become JSON with source field names."""
    if isinstance(stored_type, ArrayType | MapType | StructType):
        return F.to_json(value.cast(restore_field_names(stored_type)))
    return value.cast("string")


def _source_schema(stored_df: DataFrame) -> StructType:
    return StructType(
        [field for field in stored_df.schema if field.name not in ADDED_COLUMNS]
    )


def _record(field_types: dict[str, DataType]) -> StructType:
    return StructType(
        [
            StructField(column_name(name), field_types[name])
            for name in sorted(field_types)
        ]
    )


def _collect_fields(fields: DataFrame) -> list[Row]:
    field_rows = fields.limit(MAX_FIELDS + 1).collect()
    if len(field_rows) > MAX_FIELDS:
        raise ValueError(
            f"The lines have over {MAX_FIELDS} fields; declare a schema for them."
        )
    return field_rows


def _explode_children(values: DataFrame) -> DataFrame:
    children = values.select(
        "path", F.inline(json_values.parse_children(F.col("value")))
    )
    return children.select(F.array_append("path", F.col("name")).alias("path"), "value")


def _summarize_paths(values: DataFrame) -> DataFrame:
    """Summarise the JSON ``types`` and the numeric precision required for each ``path``."""

    def extract_significant_digits(number_text: Column) -> Column:
        return F.btrim(F.regexp_replace(number_text, r"[-.]|[eE].*", ""), F.lit("0"))

    number = F.col("number")
    is_not_null = F.col("value").isNotNull()
    double_round_trip = number.try_cast("double").cast("string")
    exponent = F.regexp_extract(number, "[eE](.*)", 1).try_cast("double")
    integer_digits, fraction_digits = (
        F.length(F.regexp_extract(number, r"(\d+)\.?(\d*)", n)) for n in (1, 2)
    )
    return (
        values.withColumn("number", json_values.number_text(F.col("value")))
        .groupBy("path")
        .agg(
            F.collect_set(
                F.when(is_not_null, json_values.json_type(F.col("value")))
            ).alias("types"),
            (F.count(number.try_cast("long")) == F.count(number)).alias("fits_long"),
            F.every(
                extract_significant_digits(number)
                == extract_significant_digits(double_round_trip)
            ).alias("fits_double"),
            F.max(integer_digits + F.zeroifnull(exponent)).alias("whole_digits"),
            F.max(fraction_digits - F.zeroifnull(exponent)).alias("fraction_digits"),
        )
    )


def _infer_numeric_type(summary: Row) -> DataType:
    if summary.fits_long:
        return LongType()
    if summary.fits_double:
        return DoubleType()
    integer_digits = max(summary.whole_digits, 0)
    scale = max(summary.fraction_digits, 0)
    if integer_digits + scale <= _DECIMAL_DIGITS:
        return DecimalType(_DECIMAL_DIGITS, int(scale))
    return StringType()


def _fields(members: Column, schema: StructType) -> list[Column]:
    return [
        _cast_json_value(members[to_field_name(f.name)], f.dataType).alias(f.name)
        for f in schema
    ]


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return json_values.as_text(value)
        case ArrayType(elementType=element_type):
            elements = json_values.parse_children(value)["value"]
            return F.transform(
                elements, lambda element: _cast_json_value(element, element_type)
            )
        case MapType():
            return F.map_from_entries(json_values.parse_children(value))
        case StructType():
            return evaluate_once(
                F.map_from_entries(json_values.parse_children(value)),
                lambda members: F.when(
                    members.isNotNull(), F.struct(*_fields(members, data_type))
                ),
            )
    return json_values.as_type(value, data_type)
