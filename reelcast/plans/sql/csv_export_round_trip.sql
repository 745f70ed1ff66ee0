SELECT id, nullif(imdb_id, '') AS imdb_id, budget, popularity, runtime,
    nullif(COLUMNS(* EXCLUDE (split, id, imdb_id, budget, popularity, runtime, revenue)), ''),
    revenue
FROM films
WHERE split = 'train'
