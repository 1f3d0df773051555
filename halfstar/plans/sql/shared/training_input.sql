SELECT r.*, {{feature_columns}}
FROM ({{valid_ratings}}) AS r LEFT JOIN movies AS m USING (movie_id)
