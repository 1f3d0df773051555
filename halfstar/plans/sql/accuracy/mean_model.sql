WITH fit AS (SELECT count(*) AS n_fit, avg(rating) AS mu FROM ({{valid_ratings}}))
SELECT n_fit, mu, count(rating) AS n_eval, sqrt(avg((rating - mu) ** 2)) AS rmse
FROM fit LEFT JOIN ({{warm_rows}}) ON true
GROUP BY n_fit, mu
