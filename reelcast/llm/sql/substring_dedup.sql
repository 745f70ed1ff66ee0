WITH
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start,
        unnest([md5_number(array_to_string(words[i + 1:i + 50], ' ')) FOR i IN range(len(words) - 49)]) AS digest
    FROM split
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY digest)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
runs AS (
    SELECT doc_id, min(place) AS start, count(*) AS n
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed)
    GROUP BY doc_id, run
),
repeats AS (
    SELECT doc_id, sum(n) AS n, string_agg(start || ':' || (start + n), ',' ORDER BY start) AS listed
    FROM runs GROUP BY doc_id
),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0)::BIGINT AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256,
    coalesce(listed, '') AS repeats
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN kept USING (doc_id)
