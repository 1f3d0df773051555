SELECT r.*, title, genres FROM ratings AS r LEFT JOIN movies USING (movie_id)
