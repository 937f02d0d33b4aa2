"""Parse JSON lines into rows.

The operators take a batch or streaming DataFrame with a ``raw_line`` column and pass through its
other columns, such as ``category`` and ``line_id``. Malformed lines never raise an error.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfwise.functions import json_values
from shelfwise.operators.interactions import filter_valid_ratings
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tables import with_pushdown_barrier
from shelfwise.schemas import OTHER_FIELDS, REVIEW_SCHEMA
from shelfwise.scratch import staged

LOADED = "loaded"
REJECTED = "rejected"
BLANK = "blank"


def is_blank() -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return F.col("raw_line").rlike(r"\A\s*+\z")


def _with_parsed_record(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    return with_pushdown_barrier(
        lines, "_record", json_values.parse_object(F.col("raw_line"), field_names)
    )


def line_status(is_loaded: Column) -> Column:
    """Classify ``raw_line`` as loaded if ``is_loaded`` is true, otherwise as blank or rejected."""
    return F.when(is_loaded, LOADED).when(is_blank(), BLANK).otherwise(REJECTED)


def classify_lines(
    lines: DataFrame, schema: StructType, strict: bool = True
) -> DataFrame:
    """Add ``line_status`` and a typed column for each schema field.

    A line is loaded if it is exactly one JSON object whose fields, including nested ones, are
    absent, null or of the expected type. With ``strict=False``, any object is loaded using
    ``from_json`` semantics. All other lines are marked blank or rejected.

    Spark and Parquet treat names as case-insensitive. A field that collides with another field or
    a column of ``lines`` gets a numeric suffix: ``Color`` becomes ``Color_2`` if ``color`` exists.
    """
    line, record = F.col("raw_line"), F.col("_record")
    output_schema = _with_distinct_names(schema, [*lines.columns, "line_status"])
    parsed = json_values.parse_object(line, schema.names if strict else [])
    if strict:
        is_loaded = json_values.matches_schema(record, schema)
        fields = json_values.typed_fields(record, schema)
    else:
        # Disable the corrupt record column, since its name could collide with a real field.
        raw_record = F.from_json(line, schema, {"columnNameOfCorruptRecord": ""})
        parsed = F.when(parsed.isNotNull(), raw_record.cast(output_schema))
        is_loaded, fields = record.isNotNull(), [
            record[name] for name in output_schema.names
        ]
    classified = with_pushdown_barrier(lines, "_record", parsed)
    classified = with_pushdown_barrier(
        classified, "line_status", line_status(is_loaded)
    )
    aliased = (
        field.alias(name)
        for field, name in zip(fields, output_schema.names, strict=True)
    )
    return classified.select(*lines.columns, "line_status", *aliased)


def _with_distinct_names(data_type: DataType, reserved: Sequence[str] = ()) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_distinct_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    # On a case collision, the name that sorts last (lowercase after uppercase) is left unchanged.
    used_names = {name.lower(): name for name in sorted(data_type.names)}
    used_names |= dict.fromkeys(name.lower() for name in reserved)
    output_schema = StructType()
    for field in data_type:
        name = field.name
        if used_names[name.lower()] != name:
            name = next(
                f"{name}_{n}"
                for n in count(2)
                if f"{name}_{n}".lower() not in used_names
            )
            used_names[name.lower()] = name
        output_schema.add(name, _with_distinct_names(field.dataType))
    return output_schema


def stringify_lines(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add ``line_status`` and the given fields as string columns.

    Any line that is a single JSON object is loaded. Its remaining fields are preserved as a JSON
    object in ``other_fields``.
    """
    record = F.col("_record")
    return with_pushdown_barrier(
        lines, "_record", json_values.parse_map(F.col("raw_line"))
    ).select(
        *lines.columns,
        line_status(record.isNotNull()).alias("line_status"),
        *(
            json_values.as_text(json_values.get_member(record, name)).alias(name)
            for name in field_names
        ),
        json_values.get_extra_members(record, field_names).alias(OTHER_FIELDS),
    )


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Return the loaded rows without ``raw_line`` and ``line_status``."""
    return classified.filter(F.col("line_status") == LOADED).drop(
        "raw_line", "line_status"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the category and raw text of each rejected line."""
    return classified.filter(F.col("line_status") == REJECTED).select(
        "category", "raw_line"
    )


def drop_loaded_raw_text(classified: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for loaded lines, halving the data stored for reuse."""
    raw_text = F.when(F.col("line_status") != LOADED, F.col("raw_line"))
    return classified.withColumn("raw_line", raw_text)


def count_status(status: str) -> Column:
    """Return an aggregate expression that counts lines with the given status."""
    return F.count_if(F.col("line_status") == status)


def read_interactions(lines: DataFrame) -> DataFrame:
    """Parse review lines into ``(user_id, item_id, rating, timestamp)``.

    Lines without a valid user, item and rating are dropped. Non-integer timestamps become null.
    No other fields are type-checked.
    """
    field_names = ["user_id", "parent_asin", "rating", "timestamp"]
    schema = StructType([REVIEW_SCHEMA[name] for name in field_names])
    parsed = _with_parsed_record(lines, field_names)
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    ratings = parsed.select(
        *passthrough_cols, *json_values.typed_fields(F.col("_record"), schema)
    )
    return filter_valid_ratings(ratings).withColumnRenamed("parent_asin", "item_id")


def profile_field_types(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the objects in each group by top-level field and JSON type.

    ``share`` is the fraction of all objects in the group, so the shares of an optional field sum
    to less than 1.
    """
    parsed = with_pushdown_barrier(
        lines, "_members", json_values.read_members(F.col("raw_line"))
    )
    # Append a null sentinel member to each object so the same pass also counts the objects.
    members = F.explode(F.array_append("_members", F.lit(None))).alias("_member")
    counts = staged(
        parsed.select(*keys, members)
        .groupBy(
            *keys,
            F.col("_member.name").alias("field"),
            json_values.json_type(F.col("_member.value")).alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"))
    )
    is_field = F.col("field").isNotNull()
    object_counts = counts.filter(~is_field).select(
        *keys, F.col("line_count").alias("_objects")
    )
    return (
        lookup_join(counts.filter(is_field), object_counts, keys)
        .withColumn("share", F.col("line_count") / F.col("_objects"))
        .drop("_objects")
    )
