"""Test reports and audits on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.queries import interactions, quality, reports
from shelfwise.schemas import ITEM_SCHEMA, REVIEW_SCHEMA
from tests.builders import RATING_SCHEMA, make_line_table, make_review_line
from tests.helpers import assert_rows, table

# Epoch milliseconds for the end of January 2020 and the start of February and April.
JANUARY = "1580515199999"
FEBRUARY = "1580515200000"
APRIL = "1585699200000"

REVIEW_COLUMNS = (
    "category user_id parent_asin rating timestamp helpful_vote verified_purchase"
)
REVIEWS = [
    ("A", "u", "i", "5", JANUARY, "3", "True"),
    ("A", "u", "i", "5", JANUARY, "3", "True"),
    ("A", "v", "i", "2.0", FEBRUARY, "-1", "yes"),
    ("A", "u", "j", "1", FEBRUARY, None, "true"),
    ("A", "v", "j", "4", APRIL, "nan", "False"),
    ("A", "w", "k", "3", "None", "", None),
    ("A", "w", "i", "five", APRIL, "1,204", "True"),
    ("B", "u", "i", "4", APRIL, "0", "True"),
]
ITEM_COLUMNS = "category parent_asin title average_rating store"
ITEMS = [
    ("A", "i", "kite", "4.5", None),
    ("A", "i", "kite", "4.5", None),
    ("A", "i", "kite", "nan", "None"),
    ("A", "i", "red kite", "3", None),
    ("A", "None", "[top]", None, None),
    ("A", "None", "top", None, None),
    ("A", "j", "ball", "nan", "[]"),
    ("A", None, "lost", None, None),
    ("A", None, "lost", None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def make_landed_table(rows, columns, schema):
        df = table(spark, rows, ", ".join(f"{name} string" for name in columns.split()))
        missing_columns = [name for name in schema.names if name not in df.columns]
        return df.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )

    category_paths = [
        ("i", ["Toys", None, "Kites"]),
        ("i", ["Toys", "Outdoor"]),
        ("j", ["Toys", "Kites"]),
        ("k", ["Tools"]),
        ("m", []),
        (None, ["Lost"]),
    ]
    ratings = [("u", "i", 5.0)] * 2 + [
        ("v", "j", 2.0),
        (None, "j", 1.0),
        ("v", "k", None),
    ]
    user_item_pairs = ["ai", "ai", "aj", "bj", "ck"]
    tables = {
        "landed_reviews": make_landed_table(REVIEWS, REVIEW_COLUMNS, REVIEW_SCHEMA),
        "landed_items": make_landed_table(ITEMS, ITEM_COLUMNS, ITEM_SCHEMA),
        "typed_items": table(
            spark, category_paths, "parent_asin string, categories array<string>"
        ),
        "typed_ratings": table(spark, [(*row, 0) for row in ratings], RATING_SCHEMA),
        "review_lines": make_line_table(
            spark, dict(enumerate(make_review_line(*pair) for pair in user_item_pairs))
        ),
    }
    root = tmp_path_factory.mktemp("tables")
    for name, table_df in tables.items():
        table_df.coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_support_sweep(spark, folder):
    # A threshold of 2 filters out item k, then user b, leaving item j with one row.
    expected = [
        (1, 5, 3, 3, 0),
        (2, 3, 1, 2, 1),
        *((n, 0, 0, 0, 0) for n in (3, 5, 10, 20)),
    ]
    assert_rows(
        interactions.support_sweep(spark, folder), [("Toys", *row) for row in expected]
    )


def test_monthly_review_trend(spark, folder):
    assert_rows(
        reports.monthly_review_trend(spark, folder),
        [
            ("A", date(2020, 1, 1), 2, 1, 1, 1, 5.0, 1.0),
            ("A", date(2020, 2, 1), 2, 2, 1, 2, 1.5, 0.5),
            ("A", date(2020, 4, 1), 1, 1, 0, 2, 4.0, 0.0),
            ("B", date(2020, 4, 1), 1, 1, 1, 1, 4.0, 1.0),
        ],
    )


def test_category_tree_counts(spark, folder):
    assert_rows(
        reports.category_tree_counts(spark, folder),
        [
            (1, "Toys", 2, 3, 4.0),
            (2, "Toys > Kites", 2, 3, 4.0),
            (2, "Toys > Outdoor", 1, 2, 5.0),
            (1, "Tools", 1, 0, None),
        ],
    )


def test_item_rating_summary(spark, folder):
    january = datetime(2020, 1, 31, 23, 59, 59)
    february = datetime(2020, 2, 1)
    april = datetime(2020, 4, 1)
    assert_rows(
        reports.item_rating_summary(spark, folder),
        [
            ("A", "i", 3, 2, 4.0, 2 / 3, 5, january, february, 4.5),
            ("A", "j", 2, 2, 2.5, 0.5, 0, february, april, None),
            ("A", "k", 1, 1, 3.0, 0.0, 0, None, None, None),
            ("B", "i", 1, 1, 4.0, 1.0, 0, april, april, None),
        ],
    )


def test_item_key_audit(spark, folder):
    expected = [("A", "i", 4, 3, 2), ("A", "None", 2, 2, 1)]
    assert_rows(quality.item_key_audit(spark, folder), expected)


def test_landed_value_audit(spark, folder):
    audit_df = (
        quality.landed_value_audit(spark, folder)
        .filter("category = 'A'")
        .drop("category")
    )
    assert_rows(
        audit_df.filter(
            F.col("column_name").isin(
                "rating", "helpful_vote", "average_rating", "store"
            )
        ),
        [
            ("review", "rating", 7, 0, 0, 0, 1),
            ("review", "helpful_vote", 7, 1, 1, 1, 1),
            ("meta", "average_rating", 9, 4, 2, 0, 0),
            ("meta", "store", 9, 7, 1, 1, None),
        ],
    )
