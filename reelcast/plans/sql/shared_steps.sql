WITH films AS (
    SELECT * REPLACE (
        if(isfinite(popularity), popularity, NULL) AS popularity,
        if(isfinite(runtime), runtime, NULL) AS runtime
    )
    FROM (SELECT 'train' AS split, * FROM films_train UNION ALL BY NAME SELECT 'test' AS split, * FROM films_test)
),
ratings AS (
    SELECT split, imdb_id,
        if(isfinite(rating), rating, NULL) AS rating,
        if(isfinite(total_votes), total_votes, NULL) AS total_votes
    FROM (SELECT 'train' AS split, * FROM ratings_train UNION ALL BY NAME SELECT 'test' AS split, * FROM ratings_test)
    WHERE imdb_id IS NOT NULL
),
resolved_ratings AS (
    SELECT split, imdb_id,
        if(count(*) = 1, min(rating), NULL) AS rating,
        if(count(*) = 1, min(total_votes), NULL) AS total_votes,
        if(count(*) = 1, 'matched', 'conflict') AS rating_status
    FROM (SELECT DISTINCT * FROM ratings)
    GROUP BY split, imdb_id
),
winning_fixes AS (
    SELECT split, id, count(*) AS n_corrections,
        arg_max(new_value, seq) FILTER (field_name = 'budget') AS budget_fix,
        arg_max(new_value, seq) FILTER (field_name = 'revenue') AS revenue_fix,
        max(seq) FILTER (field_name = 'budget') AS budget_seq,
        max(seq) FILTER (field_name = 'revenue') AS revenue_seq
    FROM corrections
    WHERE field_name = 'budget' OR (field_name = 'revenue' AND split = 'train')
    GROUP BY split, id
),
dated_films AS (
    SELECT *,
        [
            if(regexp_full_match(piece, ' *[0-9]{1,4} *'), try_cast(piece AS INTEGER), 0)
            FOR piece IN string_split(concat(release_date, '//'), '/')
        ] AS pieces,
        pieces[3] + CASE WHEN pieces[3] < 20 THEN 2000 WHEN pieces[3] < 100 THEN 1900 ELSE 0 END AS release_year,
        ln(1 + if(budget >= 0, budget::DOUBLE, NULL)) AS uncorrected_log_budget
    FROM films
),
rated_films AS (
    SELECT * FROM dated_films LEFT JOIN resolved_ratings USING (split, imdb_id)
),
corrected_films AS (
    SELECT *, ln(1 + if(budget >= 0, budget::DOUBLE, NULL)) AS log_budget
    FROM (
        SELECT * REPLACE (coalesce(budget_fix, budget) AS budget, coalesce(revenue_fix, revenue) AS revenue)
        FROM rated_films LEFT JOIN winning_fixes USING (split, id)
    )
),
peer_means AS (
    SELECT release_year, original_language, count(*) AS n_films, count(rating) AS n_rated,
        count(total_votes) AS n_voted, avg(rating) AS mean_rating, avg(total_votes) AS mean_votes
    FROM rated_films
    WHERE original_language IS NOT NULL
    GROUP BY release_year, original_language
),
imputed_films AS (
    SELECT *, coalesce(rating, mean_rating, 1.5) AS filled_rating, coalesce(total_votes, mean_votes, 6) AS filled_votes
    FROM corrected_films LEFT JOIN peer_means USING (release_year, original_language)
)
