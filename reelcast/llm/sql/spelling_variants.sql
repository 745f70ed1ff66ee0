-- Near words agree once a letter is left out of both at the same place, or out of the longer one alone.
WITH runs AS (
    SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents
),
words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM runs WHERE length(run) >= 6 GROUP BY ALL HAVING count(*) >= 5
),
shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
),
neighbours AS (
    SELECT near.word, count(*) AS n_near, max(n) AS best_n, first(other ORDER BY n DESC, other) AS best
    FROM near JOIN words ON words.word = other GROUP BY ALL
),
forms AS (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
),
roots AS (
    WITH RECURSIVE chain AS (
        SELECT word, word AS root, form FROM forms
        UNION ALL SELECT chain.word, forms.word, forms.form FROM chain JOIN forms ON forms.word = chain.form
    )
    SELECT word, root FROM chain WHERE form IS NULL
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
