WITH
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
occurrences AS (
    SELECT own.id, own.start, own.width, item.id::VARCHAR AS item_id
    FROM windows own JOIN windows item ON own.phrase = item.phrase AND item.is_item AND NOT own.is_item
),
hit AS (SELECT DISTINCT id, unnest(range(start, start + width)) AS place FROM occurrences),
runs AS (
    SELECT id, min(place) AS start, count(*) AS n
    FROM (SELECT *, place - row_number() OVER (PARTITION BY id ORDER BY place) AS run FROM hit)
    GROUP BY id, run
),
spans AS (SELECT id, sum(n) AS n, string_agg(start || ':' || (start + n), ',' ORDER BY start) AS listed FROM runs GROUP BY id),
items AS (SELECT id, list_sort(list(DISTINCT item_id)) AS item_ids FROM occurrences GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0)::BIGINT AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated,
    coalesce(listed, '') AS hit_spans
FROM split LEFT JOIN spans USING (id) LEFT JOIN items USING (id)
WHERE NOT is_item
