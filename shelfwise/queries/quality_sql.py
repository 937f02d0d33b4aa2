"""DuckDB reference SQL for the ``quality`` queries, over views named after the tables."""

from shelfwise.queries.cleaning_sql import CLEAN_ITEMS, number

NULL_PROFILE = """
SELECT column_name, total_rows, total_rows - filled AS null_rows,
       100.0 * null_rows / nullif(total_rows, 0) AS null_pct
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM typed_items)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
"""

MISSING_RATES = """
SELECT 100 * avg((brand IS NULL)::INTEGER) AS brand_missing_pct,
       100 * avg((title IS NULL)::INTEGER) AS title_missing_pct,
       100 * avg((description IS NULL)::INTEGER) AS description_missing_pct
FROM typed_items
"""

TOP_CATEGORIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, main_category NULLS LAST)::INTEGER AS position,
       main_category, count(*) AS row_count
FROM typed_items GROUP BY main_category QUALIFY position <= 10
"""

ROW_COUNT = "SELECT count(*) AS row_count FROM typed_items"

PREVIEW = "SELECT * FROM typed_ratings ORDER BY ALL NULLS FIRST LIMIT 5"


def _unpivot_sql(kind: str, table: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, * FROM {table}
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (category))))
    """


LANDED_VALUE_AUDIT = f"""
SELECT kind, category, column_name, count(*) AS total_rows,
       count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (cell IN ('None', 'nan')) AS placeholder_rows,
       count(*) FILTER (cell IN ('', '[]', '{{}}')) AS empty_rows,
       CASE WHEN column_name IN ('rating', 'timestamp', 'helpful_vote', 'average_rating',
                                 'rating_number', 'price')
            THEN total_rows - null_rows - placeholder_rows - empty_rows - count({number("cell")})
       END AS unreadable_rows
FROM ({_unpivot_sql("review", "landed_reviews")} UNION ALL {_unpivot_sql("meta", "landed_items")})
GROUP BY kind, category, column_name
"""

ITEM_KEY_AUDIT = f"""
SELECT * FROM (
    SELECT category, parent_asin, count(*) AS row_count, count(DISTINCT item) AS versions
    FROM landed_items item GROUP BY category, parent_asin HAVING count(*) > 1
) JOIN (
    SELECT category, parent_asin, count(DISTINCT combined_text) AS text_versions
    FROM ({CLEAN_ITEMS}) GROUP BY ALL
) USING (category, parent_asin)
"""
