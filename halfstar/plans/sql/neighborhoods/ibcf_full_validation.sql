WITH trained AS (SELECT *, value - user_mean AS z FROM ({{center_ratings}})),
warm AS ({{warm_holdout}}),
votes AS (
  SELECT p.user_id, p.movie_id, similarity, t.z
  FROM (SELECT DISTINCT user_id, movie_id FROM warm) AS p
  JOIN trained AS t ON t.user_id = p.user_id
  JOIN ({{similar_movies}}) AS n ON n.movie_id = p.movie_id AND n.neighbor_id = t.movie_id
)
{{warm_rows_with_votes}}
