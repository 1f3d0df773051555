SELECT user_id, movie_id, sum(rating) AS value FROM ({{valid_ratings}}) GROUP BY ALL
