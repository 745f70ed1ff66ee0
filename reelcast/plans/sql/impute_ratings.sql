SELECT split, id, filled_rating AS rating, filled_votes AS total_votes,
    if(rating IS NOT NULL, 'own', if(mean_rating IS NOT NULL, 'group', 'constant')) AS rating_source,
    if(total_votes IS NOT NULL, 'own', if(mean_votes IS NOT NULL, 'group', 'constant')) AS votes_source
FROM imputed_films
