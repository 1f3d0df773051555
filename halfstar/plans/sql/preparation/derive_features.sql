SELECT r.*, {{feature_columns}} FROM ratings AS r LEFT JOIN movies AS m USING (movie_id)
