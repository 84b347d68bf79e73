"""DuckDB SQL equivalents of the page archiving and near-duplicate jobs."""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM marked
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS following FROM texts)
    WHERE following IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one_id, other_id
    FROM (
        SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS common
        FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes one ON one.doc_id = one_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other_id FROM reached JOIN links ON reached.other_id = one_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
