"""Strict parsing of JSON lines with Spark's built-in JSON parser.

``from_json`` alone is too permissive for an audit trail: it ignores content after the first value,
parses ``5`` and ``"5"`` to the same string, and normalizes ``1.50`` to ``1.5``. A single regex
replacement therefore first *tags* every scalar, converting it to a string that encodes its type:

    "five"  ->  ":five"          1.50  ->  "1.50:"

Fields are then parsed as strings. The first character of a *tagged value* identifies its JSON type,
arrays and objects are returned as JSON text of tagged values, and numbers keep their formatting.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from shelfwise.functions.columns import evaluate_once

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR = rf'"({_STRING_BODY})"?|({_NUMBER})(?=\s*+[,\]}}])'
_TAGGED_SCALAR = rf'"([^":]++):"|("):({_STRING_BODY}")'

# Consume each escape sequence whole, so an escaped backslash never starts another escape.
_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _tagged_struct(names: Sequence[str]) -> StructType:
    return StructType([StructField(f":{name}", StringType()) for name in names])


def _parse_single_object(line: Column, object_type: DataType) -> Column:
    """Parse the line inside an array, followed by a sentinel that tagged input cannot produce.

    If the sentinel is the second element, the line contained one value and no trailing content.
    """
    tagged = F.regexp_replace(line, _SCALAR, '"$2:$1"')
    document = F.concat(F.lit('{"values":['), tagged, F.lit(',{"end":1}]}'))
    schema = (
        StructType().add("values", ArrayType(object_type)).add("corrupt", StringType())
    )

    def get_first_value(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull() & F.get(parsed["values"], 1)["end"].isNotNull()
        )
        return F.when(is_valid, F.get(parsed["values"], 0))

    return evaluate_once(
        F.from_json(document, schema, _STRICT_JSON_OPTIONS), get_first_value
    )


def parse_object(line: Column, names: Sequence[str]) -> Column:
    """Parse the named fields for use with ``field``; null unless the line is exactly one object."""
    return _parse_single_object(line, _tagged_struct(names).add("end", StringType()))


def field(record: Column, name: str) -> Column:
    """Return the tagged value of the last field with exactly this name."""
    return record[f":{name}"]


def read_members(line: Column) -> Column:
    """Parse a JSON object into ``(name, value)`` members, keeping the last value per name.

    Unpaired surrogate escapes are replaced with U+FFFD.
    """
    repaired = F.regexp_replace(line, _UP_TO_LONE_SURROGATE, r"$1\\ufffd")
    sanitized = F.when(
        line.contains(r"\ud") | line.contains(r"\uD"), repaired
    ).otherwise(line)
    return evaluate_once(parse_map(sanitized), _deduplicate_members)


def _deduplicate_members(latest_first: Column) -> Column:
    names = latest_first["key"]
    return F.transform(
        F.array_distinct(names),
        lambda name: F.struct(
            _untag_string(name).alias("name"),
            latest_first[F.array_position(names, name) - 1]["value"].alias("value"),
        ),
    )


def parse_children(value: Column) -> Column:
    """Parse a tagged object or array into ``(name, value)`` structs; names are null for arrays."""

    def to_unnamed_member(element: Column) -> Column:
        return F.struct(
            F.lit(None).cast("string").alias("name"), element.alias("value")
        )

    latest_first = F.reverse(F.map_entries(F.from_json(value, "map<string, string>")))
    members = F.when(
        value.startswith("{"), evaluate_once(latest_first, _deduplicate_members)
    )
    return members.otherwise(F.transform(_parse_array(value), to_unnamed_member))


def parse_map(line: Column) -> Column:
    """Parse a line into reversed map entries for ``get_member`` and ``get_extra_members``.

    Return null unless the line is exactly one JSON object.
    """
    return F.reverse(
        F.map_entries(_parse_single_object(line, MapType(StringType(), StringType())))
    )


def get_member(latest_first: Column, name: str) -> Column:
    """Return the tagged value of the object's last ``name`` member, given ``parse_map`` output."""
    position = F.array_position(latest_first["key"], f":{name}").cast("int")
    return F.get(latest_first, position - 1)["value"]


def get_extra_members(latest_first: Column, names: Sequence[str]) -> Column:
    """Serialize ``parse_map`` members not in ``names`` as a JSON object; null if there are none."""

    def as_json(value: Column) -> Column:
        json_array = F.to_json(F.array(_untag_string(value)))
        quoted = F.substr(json_array, F.lit(2), F.length(json_array) - 2)
        return F.coalesce(
            F.when(value.startswith(":"), quoted), as_text(value), F.lit("null")
        )

    extras = F.filter(
        latest_first, lambda entry: ~entry["key"].isin([f":{n}" for n in names])
    )
    pairs = F.transform(
        extras, lambda e: F.concat_ws(":", as_json(e["key"]), as_json(e["value"]))
    )
    json_text = F.concat(F.lit("{"), F.array_join(F.reverse(pairs), ","), F.lit("}"))
    return F.when(F.size(extras) > 0, json_text)


def parse_text_list(text: Column) -> Column:
    """Parse a JSON array, converting each element with ``as_text``; null for any other input."""
    record = parse_object(F.concat(F.lit('{"list":'), text, F.lit("}")), ["list"])
    elements = evaluate_once(
        field(record, "list"), lambda value: F.transform(_parse_array(value), as_text)
    )
    return F.when(text.startswith("[") & text.endswith("]"), elements)


def _untag_string(value: Column) -> Column:
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def number_text(value: Column) -> Column:
    """Return the original text of a tagged number; null for any other value."""
    return F.when(
        value.endswith(":") & ~value.startswith(":"), F.substring_index(value, ":", 1)
    )


def _parse_array(value: Column) -> Column:
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def _fields(value: Column, schema: StructType) -> Column:
    return F.when(
        value.startswith("{"), F.from_json(value, _tagged_struct(schema.names))
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value. An "integer" has no fraction or exponent."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(~value.endswith(":"), "boolean")
        .when(value.rlike("[.eE]"), "number")
        .otherwise("integer")
    )


def as_text(value: Column) -> Column:
    """Convert a tagged value to text.

    Strings are unescaped, numbers and booleans are kept verbatim, and arrays and objects are
    returned as JSON text.
    """
    return F.coalesce(
        _untag_string(value),
        number_text(value),
        F.regexp_replace(value, _TAGGED_SCALAR, "$1$2$3"),
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``; null wherever the JSON type does not match."""
    match data_type:
        case StringType():
            return _untag_string(value)
        case NumericType():
            return number_text(value).try_cast(data_type)
        case BooleanType():
            return value.try_cast(data_type)
        case ArrayType(elementType=element_type):
            return F.transform(
                _parse_array(value), lambda element: as_type(element, element_type)
            )
        case StructType():
            return evaluate_once(
                _fields(value, data_type),
                lambda record: F.when(
                    record.isNotNull(), F.struct(*typed_fields(record, data_type))
                ),
            )
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}.")


def typed_fields(record: Column, schema: StructType) -> list[Column]:
    """Return an object's fields as named columns cast to the schema's types."""
    return [as_type(field(record, f.name), f.dataType).alias(f.name) for f in schema]


def matches_schema(record: Column, schema: StructType) -> Column:
    """Check that the record is non-null and each field is null or matches its type, recursively."""
    checks = (_matches_type(field(record, f.name), f.dataType) for f in schema)
    return reduce(and_, checks, record.isNotNull())


def _matches_type(value: Column, data_type: DataType) -> Column:
    match data_type:
        case ArrayType(elementType=element_type):
            is_valid = value.startswith("[") & F.forall(
                _parse_array(value),
                lambda element: _matches_type(element, element_type),
            )
        case StructType():
            is_valid = evaluate_once(
                _fields(value, data_type),
                lambda record: matches_schema(record, data_type),
            )
        case _:
            is_valid = as_type(value, data_type).isNotNull()
    return value.isNull() | is_valid
