"""DuckDB reference queries for the corpus jobs whose output can be expressed exactly in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[first:first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT own.doc_id, other.doc_id AS partner, count(*) AS n
    FROM shingles AS own JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, partner
    FROM shared
    JOIN sizes AS own ON own.doc_id = shared.doc_id
    JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * n >= 75 * (own.n_shingles + other.n_shingles - n)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
