"""DuckDB reference SQL for the ``features`` queries that do not use feature hashing."""

from shelfwise.queries.cleaning_sql import NORMALIZE_TITLES

TITLE_VOCABULARY = f"""
SELECT token, count(*) AS occurrences, count(DISTINCT row_no) AS title_count,
       count(DISTINCT parent_asin) AS item_count
FROM (SELECT parent_asin, row_no, unnest(title_tokens) AS token
      FROM (SELECT *, row_number() OVER () AS row_no FROM ({NORMALIZE_TITLES})))
WHERE token <> '' GROUP BY token
"""
