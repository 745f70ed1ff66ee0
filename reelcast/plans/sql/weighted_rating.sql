SELECT *, (rating * total_votes + 6367) / nullif(total_votes + 1000, 0) AS weighted_rating
FROM (SELECT split, id, coalesce(rating, 1.5) AS rating, coalesce(total_votes, 6) AS total_votes FROM rated_films)
