SELECT warm.*, coalesce(n, 0) AS n_neighbors, round(user_mean + deviation, 9) AS prediction
FROM warm
JOIN (SELECT user_id, min(user_mean) AS user_mean FROM trained GROUP BY ALL) USING (user_id)
LEFT JOIN (
  SELECT user_id, movie_id, count(*) AS n, sum(similarity * z) / sum(abs(similarity)) AS deviation
  FROM votes WHERE similarity <> 0 GROUP BY ALL
) USING (user_id, movie_id)
