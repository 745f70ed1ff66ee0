WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
        AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
