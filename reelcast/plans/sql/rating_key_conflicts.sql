SELECT split, imdb_id, n_rows, n_versions, n_versions > 1 AS conflicting, count(id) AS n_films,
    count(id) * (n_rows - 1) AS extra_rows
FROM (
    SELECT split, imdb_id, count(*) AS n_rows, count(DISTINCT [rating, total_votes]) AS n_versions
    FROM ratings
    GROUP BY split, imdb_id
    HAVING count(*) > 1
)
LEFT JOIN films USING (split, imdb_id)
GROUP BY split, imdb_id, n_rows, n_versions
