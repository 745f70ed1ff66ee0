SELECT seq, split, id, field_name, new_value,
    if(hits, if(lead(seq) OVER cell IS NULL, 'applied', 'superseded'), 'no_target') AS outcome,
    if(hits, coalesce(lag(new_value) OVER cell, own_value), NULL) AS old_value,
    hits IS NOT NULL AND old_value IS DISTINCT FROM new_value AS changed
FROM corrections
LEFT JOIN (
    SELECT split, id, 'budget' AS field_name, budget AS own_value, true AS hits FROM films
    UNION ALL
    SELECT split, id, 'revenue', revenue, true FROM films WHERE split = 'train'
) USING (split, id, field_name)
WINDOW cell AS (PARTITION BY split, id, field_name ORDER BY seq)
