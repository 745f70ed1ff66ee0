SELECT split, id, budget, revenue, coalesce(n_corrections, 0) AS n_corrections,
    greatest(budget_seq, revenue_seq) AS last_seq
FROM corrected_films
