"""DuckDB reference SQL for the exact ``reports`` queries."""

from shelfwise.queries.cleaning_sql import CLEAN_ITEMS, CLEAN_REVIEWS
from shelfwise.queries.interactions_sql import LATEST_RATINGS, USABLE_RATINGS

_MEAN_EXPRS = (
    "avg(rating) AS mean_rating, avg(verified_purchase::INTEGER) AS verified_share"
)

ITEM_RATING_SUMMARY = f"""
SELECT * FROM (
    SELECT category, parent_asin, count(*) AS review_count, count(DISTINCT user_id) AS reviewers,
           {_MEAN_EXPRS}, coalesce(sum(helpful_vote), 0)::BIGINT AS helpful_votes,
           min(timestamp) AS first_review, max(timestamp) AS last_review
    FROM ({CLEAN_REVIEWS}) GROUP BY ALL
) LEFT JOIN (
    SELECT category, parent_asin, max(average_rating) AS listed_rating
    FROM ({CLEAN_ITEMS}) WHERE NOT isnan(average_rating) GROUP BY ALL
) USING (category, parent_asin)
"""

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS review_count, count(DISTINCT parent_asin) AS item_count,
       count(DISTINCT category) AS category_count, {_MEAN_EXPRS},
       max(in_span) AS peak_24h, median(gap) AS median_gap_seconds
FROM (
    SELECT *, moment - lag(moment) OVER history AS gap,
           count(moment) OVER (history RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS in_span
    FROM (SELECT *, epoch(timestamp) AS moment FROM ({CLEAN_REVIEWS}))
    WINDOW history AS (PARTITION BY user_id ORDER BY moment)
) GROUP BY user_id
"""

MONTHLY_REVIEW_TREND = f"""
WITH dated AS (
    SELECT *, date_trunc('month', timestamp)::DATE AS month_start,
           min(date_trunc('month', timestamp)::DATE) OVER (PARTITION BY category, user_id) AS joined
    FROM ({CLEAN_REVIEWS}) WHERE timestamp IS NOT NULL
)
SELECT category, month_start, count(*) AS review_count, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (joined = month_start) AS new_users,
       sum(new_users) OVER (PARTITION BY category ORDER BY month_start)::BIGINT AS users_so_far,
       {_MEAN_EXPRS}
FROM dated GROUP BY category, month_start
"""

CATEGORY_TREE_COUNTS = f"""
WITH branches AS (
    SELECT parent_asin AS item_id, list_filter(categories, lambda c: c IS NOT NULL) AS branch
    FROM typed_items WHERE parent_asin IS NOT NULL
), nodes AS (
    SELECT DISTINCT item_id, depth::INTEGER AS depth, array_to_string(branch[:depth], ' > ') AS path
    FROM (SELECT *, unnest(generate_series(1, len(branch))) AS depth FROM branches)
)
SELECT depth, path, count(DISTINCT item_id) AS item_count, count(rating) AS rating_count,
       avg(rating) AS mean_rating
FROM nodes LEFT JOIN ({USABLE_RATINGS}) USING (item_id) GROUP BY ALL
"""

STORE_SCORECARD = f"""
WITH offers AS (
    SELECT trim(lower(store), ' ') AS store, parent_asin,
           min(price) FILTER (isfinite(price) AND price > 0) AS price
    FROM typed_items WHERE parent_asin IS NOT NULL AND trim(store, ' ') <> '' GROUP BY 1, 2
)
SELECT * FROM (
    SELECT store, count(*) AS item_count, median(price) AS median_price FROM offers GROUP BY store
) JOIN (
    SELECT store, count(rating) AS rating_count, count(DISTINCT user_id) AS reviewers,
           avg(rating) AS mean_rating
    FROM offers LEFT JOIN ({LATEST_RATINGS}) USING (parent_asin) GROUP BY store
) USING (store)
"""
