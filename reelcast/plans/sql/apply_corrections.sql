SELECT split, id, budget, revenue, budget_seq, revenue_seq FROM corrected_films
