SELECT split, id, if(isfinite(COLUMNS('_per_')), COLUMNS('_per_'), 0)
FROM (
    SELECT split, id,
        log_budget / nullif(runtime, 0) AS budget_per_runtime,
        log_budget / nullif(popularity, 0) AS budget_per_popularity,
        log_budget / (release_year * release_year) AS budget_per_year_squared,
        release_year / nullif(popularity, 0) AS year_per_popularity,
        popularity / release_year AS popularity_per_year,
        filled_votes / nullif(popularity, 0) AS votes_per_popularity,
        filled_rating / nullif(popularity, 0) AS rating_per_popularity,
        filled_votes / nullif(filled_rating, 0) AS votes_per_rating,
        filled_votes / release_year AS votes_per_year,
        log_budget / nullif(filled_rating, 0) AS budget_per_rating,
        runtime / nullif(filled_rating, 0) AS runtime_per_rating,
        log_budget / nullif(filled_votes, 0) AS budget_per_votes
    FROM imputed_films
)
