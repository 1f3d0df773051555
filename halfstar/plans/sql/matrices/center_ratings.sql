SELECT *, avg(value) OVER (PARTITION BY user_id) AS user_mean,
       round(value - user_mean, 9) + 0.0 AS centered
FROM ({{cells}})
