"""DuckDB reference SQL for the ``updates`` queries, over views named after the tables."""

from shelfwise.queries.cleaning_sql import (
    CLEAN_ITEMS,
    CLEAN_REVIEWS,
    clean_reviews_sql,
    clean_typed_items_sql,
)
from shelfwise.queries.ingest_sql import NUMBERED_ITEMS, NUMBERED_REVIEWS


def _deduplicate_sql(source_sql: str, keys: list[str]) -> str:
    return f"""
    SELECT * EXCLUDE (line_id), line_id FROM ({source_sql})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {", ".join(keys)})
    """


def _upsert_sql(target_sql: str, source_sql: str, keys: list[str]) -> str:
    condition = " AND ".join(
        f"stored.{key} IS NOT DISTINCT FROM delivered.{key}" for key in keys
    )
    return f"""
    WITH stored AS ({target_sql}), delivered AS (SELECT * EXCLUDE (line_id) FROM ({source_sql}))
    SELECT *, 'kept' AS action FROM stored WHERE NOT EXISTS (FROM delivered WHERE {condition})
    UNION ALL
    SELECT *, if(EXISTS (FROM stored WHERE {condition}), 'updated', 'inserted') FROM delivered
    """


_ITEM_KEY = ["category", "parent_asin"]
_REVIEW_KEY = ["category", "user_id", "parent_asin", "timestamp"]

INCOMING_ITEMS = _deduplicate_sql(
    clean_typed_items_sql(f"({NUMBERED_ITEMS})", "line_id, category, parent_asin"),
    _ITEM_KEY,
)
INCOMING_REVIEWS = _deduplicate_sql(
    clean_reviews_sql(f"({NUMBERED_REVIEWS})"), _REVIEW_KEY
)

UPSERT_ITEMS = _upsert_sql(CLEAN_ITEMS, INCOMING_ITEMS, _ITEM_KEY)
MERGE_REVIEWS = _upsert_sql(CLEAN_REVIEWS, INCOMING_REVIEWS, _REVIEW_KEY)
