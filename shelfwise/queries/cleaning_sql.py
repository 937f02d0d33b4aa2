"""DuckDB reference SQL for the ``cleaning`` queries, over views named after the input tables."""


def number(column: str) -> str:
    """Return SQL that parses a string column as a finite decimal number, or null if invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    cast_expr = f"TRY_CAST({column} AS DOUBLE)"
    return f"if(regexp_full_match({column}, {pattern}) AND isfinite({cast_expr}), {cast_expr}, NULL)"


def flatten_list_sql(text: str) -> str:
    """Return SQL that strips list brackets and quotes from a string expression."""
    return f"""translate(coalesce({text}, ''), '[]''"', '')"""


def _float_or_nan(column: str) -> str:
    return f"if(lower(trim({column})) = 'nan', 'nan'::DOUBLE, {number(column)})::FLOAT AS {column}"


_RATING_EXPR = f"{number('rating')}::FLOAT AS rating"
_VOTES_EXPR = f"TRY_CAST(trunc({number('helpful_vote')}) AS INTEGER) AS helpful_vote"
_VERIFIED_EXPR = "coalesce(verified_purchase IN ('TRUE', 'true', 'True'), false) AS verified_purchase"
_EPOCH_SECONDS_EXPR = f"trunc({number('timestamp')} / 1000)"
_TIMESTAMP_EXPR = f"""CASE WHEN {_EPOCH_SECONDS_EXPR} BETWEEN -62135596800 AND 253402300799
                    THEN make_timestamp({_EPOCH_SECONDS_EXPR}::BIGINT * 1000000) END AS timestamp"""
_ITEM_NUMERIC_EXPRS = f"""{_float_or_nan("average_rating")},
    TRY_CAST(round({number("rating_number")}) AS INTEGER) AS rating_number, {_float_or_nan("price")}
"""


def clean_reviews_sql(table: str) -> str:
    """Return a query that cleans a table of all-string reviews."""
    return f"""
    SELECT category, * EXCLUDE (category) REPLACE (
        {_RATING_EXPR}, coalesce(title, '') AS title, coalesce(text, '') AS text,
        {_TIMESTAMP_EXPR}, {_VOTES_EXPR}, {_VERIFIED_EXPR})
    FROM {table}
    WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND {number("rating")} IS NOT NULL
    """


def _with_clean_text(items_query: str) -> str:
    return f"""
    SELECT *, concat_ws(' ', clean_title, clean_categories, clean_features, clean_description)
              AS combined_text
    FROM (SELECT * EXCLUDE (title, categories, features, description),
                 {flatten_list_sql("title")} AS clean_title, {flatten_list_sql("categories")} AS clean_categories,
                 left({flatten_list_sql("features")}, 500) AS clean_features,
                 left({flatten_list_sql("description")}, 1000) AS clean_description
          FROM ({items_query}) WHERE parent_asin IS NOT NULL)
    """


def clean_typed_items_sql(table: str, key_columns: str = "parent_asin") -> str:
    """Return a query that cleans a table of typed items."""
    return _with_clean_text(f"""
    SELECT {key_columns}, average_rating::FLOAT AS average_rating,
           TRY_CAST(rating_number AS INTEGER) AS rating_number, price::FLOAT AS price, store, title,
           list_aggregate(COLUMNS('^(categories|features|description)$'), 'string_agg', ', ')
    FROM {table}
    """)


CLEAN_REVIEWS = clean_reviews_sql("landed_reviews")

CLEAN_REVIEWS_NULL_TOKENS = clean_reviews_sql("""
(SELECT category, nullif(nullif(COLUMNS(* EXCLUDE (category)), 'None'), 'nan') FROM landed_reviews)
""")

QUARANTINE_REVIEWS = f"""
SELECT category, * EXCLUDE (category),
       CASE WHEN user_id IS NULL THEN 'missing_user' WHEN parent_asin IS NULL THEN 'missing_item'
            WHEN rating IS NULL THEN 'missing_rating'
            WHEN {number("rating")} IS NULL THEN 'bad_rating' END AS reason
FROM landed_reviews WHERE reason IS NOT NULL
"""

CLEAN_ITEMS = _with_clean_text(f"""
SELECT category, parent_asin, {_ITEM_NUMERIC_EXPRS}, store, title, categories, features, description
FROM landed_items
""")

CLEAN_TYPED_ITEMS = clean_typed_items_sql("typed_items")

NORMALIZE_TITLES = """
SELECT parent_asin, title,
       trim(regexp_replace(regexp_replace(lower(title), '<[^>]+>', ' ', 'g'),
                           '[^a-z0-9]+', ' ', 'g')) AS title_clean,
       string_split(title_clean, ' ') AS title_tokens
FROM typed_items WHERE title IS NOT NULL AND parent_asin IS NOT NULL
"""

CLEANING_PREVIEW = f"""
SELECT row_no::INTEGER AS row_no, parent_asin, left(title, 100) AS title,
       left(title_clean, 100) AS title_clean, title_tokens[:5] AS title_tokens
FROM (SELECT *, row_number() OVER (ORDER BY parent_asin, title) AS row_no FROM ({NORMALIZE_TITLES}))
WHERE row_no <= 10
"""

DROP_INCOMPLETE = """
SELECT * FROM typed_ratings
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND NOT isnan(rating)
"""


def _select_from_reviews(columns: str) -> str:
    return f"SELECT category, user_id, parent_asin, {columns} FROM landed_reviews"


def _select_from_items(columns: str) -> str:
    return f"SELECT category, parent_asin, {columns} FROM landed_items"


def _select_from_titles(expr: str) -> str:
    return f"SELECT parent_asin, title, {expr} AS result FROM typed_items"


FILL_MISSING_TEXT = _select_from_reviews(
    "coalesce(title, '') AS title, coalesce(text, '') AS text"
)
CAST_REVIEW_NUMBERS = _select_from_reviews(f"{_RATING_EXPR}, {_VOTES_EXPR}")
PARSE_FLAG = _select_from_reviews(_VERIFIED_EXPR)
EPOCH_MS_TO_TIMESTAMP = _select_from_reviews(_TIMESTAMP_EXPR)

_FLATTENED_TEXT_EXPRS = ", ".join(
    map(flatten_list_sql, ["title", "categories", "features", "description"])
)
CAST_ITEM_NUMBERS = _select_from_items(_ITEM_NUMERIC_EXPRS)
FLATTEN_LIST_TEXT = _select_from_items(f"{flatten_list_sql('description')} AS text")
TRUNCATE_TEXT = _select_from_items(f"left({flatten_list_sql('features')}, 500) AS text")
COMBINE_TEXT = _select_from_items(f"concat_ws(' ', {_FLATTENED_TEXT_EXPRS}) AS text")

LOWERCASE = _select_from_titles("lower(title)")
STRIP_TAGS = _select_from_titles("regexp_replace(title, '<[^>]+>', ' ', 'g')")
STRIP_SYMBOLS = _select_from_titles(
    r"regexp_replace(lower(title), '[^a-z0-9\s\v]', ' ', 'g')"
)
SQUEEZE_SPACES = _select_from_titles(
    r"trim(regexp_replace(title, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))"
)
SPLIT_TOKENS = _select_from_titles("string_split(title, ' ')")
