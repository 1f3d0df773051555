-- Given trained and active cells and settings(method, size), predicts the unrated movies.
votes AS (
  SELECT 'ubcf' AS method, n.user_id, t.movie_id, rank, similarity, z
  FROM ({{similar_users}}) AS n JOIN trained AS t ON t.user_id = n.neighbor_id
  UNION ALL
  SELECT 'ibcf', a.user_id, n.movie_id, rank, similarity, z
  FROM ({{similar_movies}}) AS n JOIN active AS a ON a.movie_id = n.neighbor_id
),
predictions AS (
  SELECT method, size, user_id, movie_id, count(*) AS n_neighbors,
         round(min(user_mean) + sum(similarity * z) / sum(abs(similarity)), 9) AS prediction
  FROM votes
  JOIN settings USING (method)
  JOIN (SELECT user_id, min(user_mean) AS user_mean FROM active GROUP BY ALL) USING (user_id)
  ANTI JOIN active USING (user_id, movie_id)
  WHERE similarity <> 0 AND rank <= size
  GROUP BY method, size, user_id, movie_id
)
