"""DuckDB reference SQL for the ``interactions`` queries."""

from shelfwise.queries.cleaning_sql import CLEAN_REVIEWS
from shelfwise.queries.ingest_sql import PARSED_LINES

SOURCE_INTERACTIONS = f"""
SELECT category, obj->>'user_id' AS user_id, obj->>'parent_asin' AS item_id,
       TRY_CAST(obj->>'rating' AS DOUBLE) AS rating,
       CASE WHEN json_type(obj, '$.timestamp') LIKE '%INT'
            THEN TRY_CAST(obj->>'timestamp' AS BIGINT) END AS timestamp, line_id
FROM ({PARSED_LINES})
WHERE kind = 'review' AND json_type(obj, '$.user_id') = 'VARCHAR'
  AND json_type(obj, '$.parent_asin') = 'VARCHAR'
  AND json_type(obj, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(rating)
"""


def _min_support_sql(thresholds: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * FROM (SELECT *, unnest({thresholds}) AS min_count FROM ({SOURCE_INTERACTIONS}))
        QUALIFY count(*) OVER (PARTITION BY min_count, category, item_id) >= min_count
    ) QUALIFY count(*) OVER (PARTITION BY min_count, category, user_id) >= min_count
    """


FILTER_MIN_SUPPORT = (
    f"SELECT * EXCLUDE (line_id, min_count) FROM ({_min_support_sql('[5]')})"
)

_THRESHOLDS = "[1, 2, 3, 5, 10, 20]"
SUPPORT_SWEEP = f"""
SELECT category, min_count, count(line_id) AS interactions, count(DISTINCT user_id) AS user_count,
       count(DISTINCT item_id) AS item_count,
       count(DISTINCT item_id) FILTER (item_rows < min_count) AS items_below
FROM (SELECT DISTINCT category, unnest({_THRESHOLDS}) AS min_count FROM ({SOURCE_INTERACTIONS}))
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY min_count, category, item_id) AS item_rows
    FROM ({_min_support_sql(_THRESHOLDS)})
) USING (category, min_count)
GROUP BY category, min_count
"""

SAMPLE_USER_HISTORIES = f"""
SELECT category, user_id, parent_asin, rating, timestamp FROM ({CLEAN_REVIEWS})
WHERE ('0x' || left(md5('42:' || user_id), 8))::BIGINT % 10000 < 2000
"""

SAMPLE_USERS = f"SELECT DISTINCT user_id FROM ({SAMPLE_USER_HISTORIES})"

DISTINCT_USERS = f"SELECT DISTINCT user_id FROM ({CLEAN_REVIEWS})"

KEEP_USER_HISTORIES = f"""
SELECT category, user_id, parent_asin, rating FROM ({CLEAN_REVIEWS})
WHERE user_id IN (SELECT user_id FROM ({SOURCE_INTERACTIONS}))
"""

USABLE_RATINGS = """
SELECT user_id, parent_asin AS item_id, rating, timestamp FROM typed_ratings
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND isfinite(rating)
"""

LATEST_RATINGS = f"""
SELECT user_id, item_id AS parent_asin, rating, timestamp,
       count(*) OVER (PARTITION BY user_id, item_id) AS review_count
FROM ({USABLE_RATINGS})
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY timestamp DESC NULLS LAST, rating DESC) = 1
"""

CO_REVIEWED_ITEMS = f"""
WITH links AS (
    SELECT user_id, parent_asin, count(*) OVER (PARTITION BY parent_asin) AS users
    FROM ({LATEST_RATINGS})
), pairs AS (
    SELECT a.parent_asin, b.parent_asin AS other_asin, count(*) AS shared_users,
           count(*) / sqrt(any_value(a.users * b.users)) AS score
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT parent_asin, other_asin,
       row_number() OVER (PARTITION BY parent_asin
                          ORDER BY round(score, 9) DESC, other_asin)::INTEGER AS rank,
       shared_users, score
FROM pairs QUALIFY rank <= 10
"""

RATINGS_PER_ITEM = (
    "SELECT parent_asin, count(*) AS row_count FROM typed_ratings GROUP BY ALL"
)

FREQUENT_ITEMS = f"""
SELECT item_id, count(*) AS row_count FROM ({USABLE_RATINGS}) GROUP BY ALL HAVING count(*) >= 5
"""

KEEP_POPULAR_ITEMS = f"""
SELECT * FROM ({USABLE_RATINGS}) QUALIFY count(*) OVER (PARTITION BY item_id) >= 5
"""

KEEP_ACTIVE_USERS = f"""
SELECT * FROM ({USABLE_RATINGS}) QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
"""
