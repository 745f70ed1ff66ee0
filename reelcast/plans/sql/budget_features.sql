SELECT split, id, release_year, budget AS original_budget,
    budget::DOUBLE * (1 + 0.018 * (2018 - release_year)) AS inflation_budget, log_budget
FROM corrected_films
