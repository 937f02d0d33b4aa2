"""DuckDB reference SQL for the ``ingest`` queries, over views named after the input tables."""

# Review and item lines. `obj` holds the parsed line if it is a single JSON object, else null.
PARSED_LINES = r"""
SELECT *, regexp_full_match(raw_line, '\s*') AS is_blank,
       CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
            THEN raw_line::JSON END AS obj
FROM (SELECT 'review' AS kind, line_id, category, raw_line FROM review_lines
      UNION ALL SELECT 'meta', line_id, category, raw_line FROM item_lines)
"""

LAND_CATEGORIES = f"""
WITH sources AS (
    SELECT category, kind, count(obj) AS objects,
           count(*) FILTER (obj IS NULL AND NOT is_blank) AS others
    FROM ({PARSED_LINES}) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN is_skipped THEN 'skipped'
                   WHEN dataset_id > min(dataset_id) FILTER (objects IS NULL AND NOT is_skipped)
                                     OVER (PARTITION BY category) THEN 'abandoned'
                   WHEN objects IS NULL THEN 'failed'
                   ELSE 'landed' END AS status
    FROM landing_plan LEFT JOIN sources USING (category, kind)
)
SELECT category, kind, status, if(status = 'landed', objects, 0) AS landed_rows,
       if(status = 'landed', others, 0) AS rejected_lines
FROM judged
"""

INGEST_CATEGORIES = f"""
SELECT category, kind, count(*) AS row_count
FROM ({PARSED_LINES}) WHERE obj IS NOT NULL GROUP BY ALL
"""

NUMBERED_REVIEWS = f"""
SELECT category, obj->>'user_id' AS user_id, obj->>'parent_asin' AS parent_asin,
       obj->>'asin' AS asin, obj->>'rating' AS rating, obj->>'title' AS title,
       obj->>'text' AS text, obj->>'images' AS images, obj->>'timestamp' AS timestamp,
       obj->>'helpful_vote' AS helpful_vote, obj->>'verified_purchase' AS verified_purchase, line_id
FROM ({PARSED_LINES}) WHERE kind = 'review' AND obj IS NOT NULL
"""

LAND_REVIEWS = f"SELECT * EXCLUDE (line_id) FROM ({NUMBERED_REVIEWS})"

LAND_ITEMS = f"""
SELECT category, obj->>'parent_asin' AS parent_asin, obj->>'main_category' AS main_category,
       obj->>'title' AS title, obj->>'average_rating' AS average_rating,
       obj->>'rating_number' AS rating_number, obj->>'price' AS price, obj->>'store' AS store,
       obj->>'brand' AS brand, obj->>'categories' AS categories, obj->>'features' AS features,
       obj->>'description' AS description, obj->>'images' AS images, obj->>'details' AS details
FROM ({PARSED_LINES}) WHERE kind = 'meta' AND obj IS NOT NULL
"""

# Allowed JSON types for each path in an item line. Null is always allowed.
_TEXT, _WHOLE = "'VARCHAR'", "'BIGINT', 'UBIGINT'"
_ALLOWED_JSON_TYPES = {
    **dict.fromkeys(["parent_asin", "main_category", "title", "store", "brand"], _TEXT),
    **dict.fromkeys(["average_rating", "price"], f"{_WHOLE}, 'DOUBLE'"),
    "rating_number": _WHOLE,
    **dict.fromkeys(["categories", "features", "description", "images"], "'ARRAY'"),
    **dict.fromkeys(["categories[*]", "features[*]", "description[*]"], _TEXT),
    **dict.fromkeys(["images[*]", "details"], "'OBJECT'"),
    **dict.fromkeys(["images[*].variant", "images[*].url"], _TEXT),
    **dict.fromkeys(["details.color", "details.material", "details.weight"], _TEXT),
}
_MATCHES_SCHEMA = " AND ".join(
    (
        f"list_has_all(['NULL', {types}], json_type(obj, '$.{path}'))"
        if "*" in path
        else f"coalesce(json_type(obj, '$.{path}'), 'NULL') IN ('NULL', {types})"
    )
    for path, types in _ALLOWED_JSON_TYPES.items()
)
_CLASSIFIED_ITEM_LINES = f"""
SELECT *, obj IS NOT NULL AND {_MATCHES_SCHEMA} AS is_loaded FROM ({PARSED_LINES}) WHERE kind = 'meta'
"""

NUMBERED_ITEMS = f"""
SELECT category, unnest(from_json(obj, '{{
           "parent_asin": "VARCHAR", "main_category": "VARCHAR", "title": "VARCHAR",
           "average_rating": "DOUBLE", "rating_number": "BIGINT", "price": "DOUBLE",
           "store": "VARCHAR", "brand": "VARCHAR", "categories": ["VARCHAR"],
           "features": ["VARCHAR"], "description": ["VARCHAR"],
           "images": [{{"variant": "VARCHAR", "url": "VARCHAR"}}],
           "details": {{"color": "VARCHAR", "material": "VARCHAR", "weight": "VARCHAR"}}}}')),
       line_id
FROM ({_CLASSIFIED_ITEM_LINES}) WHERE is_loaded
"""

CONVERT_ITEM_LINES = f"SELECT * EXCLUDE (line_id) FROM ({NUMBERED_ITEMS})"

LINE_COUNTS = f"""
SELECT category, count(*) AS source_lines, count(*) FILTER (is_loaded) AS loaded_rows,
       count(*) FILTER (NOT is_loaded AND NOT is_blank) AS rejected_lines,
       count(*) FILTER (is_blank) AS blank_lines
FROM ({_CLASSIFIED_ITEM_LINES}) GROUP BY ALL
"""

RECONCILE_COUNTS = f"""
SELECT *, source_lines - loaded_rows AS difference, source_lines = loaded_rows AS is_match
FROM ({LINE_COUNTS})
"""

INFER_LINE_SCHEMA = f"""
WITH members AS (
    SELECT kind, category, objects, unnest(json_keys(obj)) AS field,
           unnest(json_type(obj, '$.*')) AS type
    FROM (SELECT *, count(obj) OVER (PARTITION BY kind, category) AS objects FROM ({PARSED_LINES}))
)
SELECT kind, category, field,
       CASE WHEN type LIKE '%INT' THEN 'integer' WHEN type = 'DOUBLE' THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS line_count, count(*) / any_value(objects) AS share
FROM members GROUP BY ALL
"""

READ_CATEGORY = """
SELECT category, * EXCLUDE (category) FROM landed_reviews WHERE category = 'Workshop_and_Yard'
"""

TYPED_ITEMS = "SELECT * FROM typed_items"

TYPED_RATINGS = "SELECT * FROM typed_ratings"
