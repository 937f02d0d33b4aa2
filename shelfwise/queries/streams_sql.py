"""DuckDB reference SQL for the final results of ``streams`` queries with no batch equivalent."""

from shelfwise.queries.interactions_sql import SOURCE_INTERACTIONS, USABLE_RATINGS

LATEST_REVIEWS = f"""
SELECT * FROM ({SOURCE_INTERACTIONS})
QUALIFY row_number() OVER (PARTITION BY category, user_id, item_id
                           ORDER BY timestamp DESC NULLS LAST, line_id DESC) = 1
"""

DAILY_STATS = f"""
SELECT category, epoch_ms(timestamp)::DATE AS review_day, count(*) AS review_count,
       count(*) FILTER (rating <= 2) AS low_ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM ({SOURCE_INTERACTIONS})
      WHERE timestamp BETWEEN -62135596800000 AND 253402300799999)
GROUP BY ALL
"""

REVIEW_SESSIONS = f"""
WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) > 1800000
              AS after_pause
    FROM ({USABLE_RATINGS}) WHERE timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS sitting
    FROM marked
)
SELECT user_id, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS review_count,
       count(DISTINCT item_id) AS item_count, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
"""
