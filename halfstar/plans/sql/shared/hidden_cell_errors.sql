-- The errors of the given predictions on the hidden cells, per setting.
SELECT method, size, (SELECT count(*) FROM hidden) AS n_hidden, count(miss) AS n_scored,
       sqrt(avg(miss * miss)) AS rmse, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
       rmse IS NOT NULL
       AND row_number() OVER (PARTITION BY method ORDER BY round(rmse, 9), size) = 1 AS is_best
FROM settings LEFT JOIN (
  SELECT method, size, prediction - value AS miss
  FROM predictions JOIN hidden USING (user_id, movie_id)
) USING (method, size)
GROUP BY method, size
