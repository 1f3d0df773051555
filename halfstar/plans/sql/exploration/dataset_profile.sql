WITH delivered AS (
  SELECT 'ratings' AS dataset, * FROM ratings
  UNION ALL SELECT 'tuning_ratings', * FROM tuning_ratings
  UNION ALL SELECT 'holdout_ratings', * FROM holdout_ratings
)
SELECT dataset, count(user_id) AS n_rows, count(*) FILTER (counts) AS n_ratings,
       count(DISTINCT user_id) FILTER (counts) AS n_users,
       count(DISTINCT movie_id) FILTER (counts) AS n_movies,
       avg(rating) FILTER (counts) AS mean_rating
FROM (VALUES ('ratings'), ('tuning_ratings'), ('holdout_ratings')) AS names(dataset)
LEFT JOIN (SELECT *, rating BETWEEN 0 AND 5 AS counts FROM delivered) USING (dataset)
GROUP BY dataset
