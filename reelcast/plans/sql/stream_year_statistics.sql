SELECT release_year, count(*) AS n_films, avg(runtime) AS mean_runtime, avg(popularity) AS mean_popularity,
    avg(uncorrected_log_budget) AS mean_log_budget
FROM dated_films
GROUP BY release_year
