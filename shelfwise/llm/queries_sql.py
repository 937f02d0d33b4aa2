"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER reading, lead(word, 2) OVER reading,
        lead(word, 3) OVER reading, lead(word, 4) OVER reading
    ) AS shingle
    FROM placed
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
