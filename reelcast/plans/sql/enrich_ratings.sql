SELECT split, id, imdb_id, rating, total_votes, count(ratings.imdb_id) OVER (PARTITION BY split, id) AS n_matches
FROM films LEFT JOIN ratings USING (split, imdb_id)
