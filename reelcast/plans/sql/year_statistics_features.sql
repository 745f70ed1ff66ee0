SELECT split, id, release_year,
    avg(runtime) OVER same_year AS mean_runtime_by_year,
    avg(popularity) OVER same_year AS mean_popularity_by_year,
    avg(log_budget) OVER same_year AS mean_budget_by_year,
    median(log_budget) OVER same_year AS median_budget_by_year,
    popularity / nullif(mean_popularity_by_year, 0) AS popularity_to_year_mean
FROM corrected_films
WINDOW same_year AS (PARTITION BY release_year)
