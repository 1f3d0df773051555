WITH cells AS ({{cells}}),
per_user AS (SELECT user_id, count(*) AS n FROM cells GROUP BY ALL),
per_movie AS (SELECT movie_id, count(*) AS n FROM cells GROUP BY ALL)
SELECT * FROM cells
WHERE user_id IN (SELECT user_id FROM per_user QUALIFY n > round(quantile_cont(n, 0.9) OVER (), 6))
  AND movie_id IN (
    SELECT movie_id FROM per_movie QUALIFY n > round(quantile_cont(n, 0.9) OVER (), 6)
  )
