WITH {{newcomer_audience}}, settings AS ({{standard_settings}}),
{{neighborhood_predictions}},
runs AS ({{standard_run}}),
training AS (
  SELECT r.*, {{feature_columns}}
  FROM (FROM ratings UNION ALL FROM newcomer_ratings) AS r LEFT JOIN movies AS m USING (movie_id)
  WHERE rating BETWEEN 0 AND 5
),
{{sequential_fit}},
common AS (
  SELECT user_id, movie_id, min(value) AS value
  FROM hidden JOIN predictions USING (user_id, movie_id)
  GROUP BY ALL HAVING count(*) = 2
),
misses AS (
  SELECT method, prediction - value AS miss FROM common JOIN predictions USING (user_id, movie_id)
  UNION ALL
  SELECT 'user_mean', (SELECT min(user_mean) FROM active WHERE user_id = c.user_id) - value
  FROM common AS c
  UNION ALL
  SELECT 'two_effects', (SELECT min(mu + movie_effect) FROM with_user WHERE movie_id = c.movie_id)
                        + (SELECT min(user_effect) FROM with_user WHERE user_id = c.user_id) - value
  FROM common AS c
)
SELECT method, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('ubcf'), ('ibcf'), ('user_mean'), ('two_effects')) AS methods(method)
LEFT JOIN misses USING (method)
GROUP BY method
