"""Source data schemas and the key columns shared across tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The two kinds of dataset that every category has: its reviews and its item listings.
REVIEW = "review"
META = "meta"

ITEM_KEY = ("category", "parent_asin")
USER_KEY = ("category", "user_id")
PAIR_KEY = ("category", "user_id", "parent_asin")

# Landed column that stores any fields not in the schemas below as a JSON object.
OTHER_FIELDS = "other_fields"

# Sentinel strings that older ingestion runs wrote in place of null.
NULL_PLACEHOLDERS = ("None", "nan")


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REVIEW_SCHEMA = _record(
    user_id=StringType(),
    parent_asin=StringType(),
    asin=StringType(),
    rating=DoubleType(),
    title=StringType(),
    text=StringType(),
    images=ArrayType(_record(url=StringType())),
    timestamp=LongType(),
    helpful_vote=LongType(),
    verified_purchase=BooleanType(),
)

REVIEW_COLUMNS = ("category", *REVIEW_SCHEMA.names)

ITEM_SCHEMA = _record(
    parent_asin=StringType(),
    main_category=StringType(),
    title=StringType(),
    average_rating=DoubleType(),
    rating_number=LongType(),
    price=DoubleType(),
    store=StringType(),
    brand=StringType(),
    categories=ArrayType(StringType()),
    features=ArrayType(StringType()),
    description=ArrayType(StringType()),
    images=ArrayType(_record(variant=StringType(), url=StringType())),
    details=_record(color=StringType(), material=StringType(), weight=StringType()),
)

SCHEMA_BY_KIND = {REVIEW: REVIEW_SCHEMA, META: ITEM_SCHEMA}
