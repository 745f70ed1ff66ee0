SELECT split, id,
    avg(filled_votes) OVER (PARTITION BY release_year) AS mean_votes_by_year,
    avg(filled_votes) OVER (PARTITION BY round(filled_rating, 6)) AS mean_votes_by_rating
FROM imputed_films
