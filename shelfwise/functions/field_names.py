"""Reversible encoding of JSON field names as column names.

Spark column names are case-insensitive, while a JSON field name can be any string, even an empty
one. ``Title`` is therefore stored as ``^title``, ``a.b`` as ``a%2eb`` and the empty name as ``%``.
Names containing only lowercase letters, digits and underscores are unchanged, unless they collide
with a column added by a job.
"""

import re
from urllib.parse import unquote

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Columns that jobs add alongside a record's source fields.
ADDED_COLUMNS = ("category", "raw_line", "line_status", "title_clean", "title_tokens")

_EMPTY_NAME_PLACEHOLDER = "%"


def column_name(field_name: str) -> str:
    """Encode a JSON field name as a column name."""
    unsafe_pattern = "^." if field_name in ADDED_COLUMNS else "[^A-Za-z0-9_]"
    escaped = re.sub(
        unsafe_pattern, lambda match: "%" + match[0].encode().hex("%"), field_name
    )
    return re.sub("[A-Z]", r"^\g<0>", escaped).lower() or _EMPTY_NAME_PLACEHOLDER


def to_field_name(column: str) -> str:
    """Decode a column name to its JSON field name; the inverse of ``column_name``."""
    if column == _EMPTY_NAME_PLACEHOLDER:
        return ""
    return unquote(re.sub(r"\^(.)", lambda match: match[1].upper(), column))


def restore_field_names(data_type: DataType) -> DataType:
    """Recursively restore the original JSON field names in a stored data type."""
    match data_type:
        case ArrayType(elementType=element_type):
            return ArrayType(restore_field_names(element_type))
        case StructType():
            return StructType(
                [
                    StructField(to_field_name(f.name), restore_field_names(f.dataType))
                    for f in data_type
                ]
            )
    return data_type
