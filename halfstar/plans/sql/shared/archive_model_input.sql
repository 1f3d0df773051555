SELECT r.*, {{feature_columns}}
FROM ({{accepted_rating_lines}}) AS r
LEFT JOIN (
  SELECT * FROM ({{accepted_movie_lines}})
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1
) AS m USING (movie_id)
