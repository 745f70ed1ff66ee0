SELECT split, id, imdb_id, budget, revenue, ln(1 + if(revenue >= 0, revenue::DOUBLE, NULL)) AS label,
    rating, total_votes, coalesce(rating_status, 'none') AS rating_status
FROM corrected_films
