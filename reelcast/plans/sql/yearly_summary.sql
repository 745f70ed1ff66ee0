SELECT release_year, count(*) AS n_films,
    avg((coalesce(rating, 1.5) * votes + 6367) / nullif(votes + 1000, 0)) AS mean_weighted_rating,
    avg(budget::DOUBLE * (1 + 0.018 * (2018 - release_year))) AS mean_inflation_budget,
    median(uncorrected_log_budget) AS median_log_budget
FROM (SELECT *, coalesce(total_votes, 6) AS votes FROM rated_films)
GROUP BY release_year
