SELECT r.*, {{feature_columns}}
FROM holdout_ratings AS r LEFT JOIN movies AS m USING (movie_id)
WHERE rating BETWEEN 0 AND 5
