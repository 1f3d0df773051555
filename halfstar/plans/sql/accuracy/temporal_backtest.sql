WITH dated AS (
  SELECT *, CAST(date_trunc('quarter', make_timestamp(epoch_s * 1000000)) AS DATE) AS quarter
  FROM (SELECT * FROM ({{valid_ratings}}) WHERE epoch_s BETWEEN -9999999999 AND 9999999999)
),
past AS (
  SELECT *, avg(rating) OVER (PARTITION BY quarter_start) AS mu
  FROM dated JOIN (SELECT DISTINCT quarter AS quarter_start FROM dated) ON quarter < quarter_start
),
fits AS (SELECT quarter_start, count(*) AS n_fit, min(mu) AS mu FROM past GROUP BY ALL),
movie_effects AS (
  SELECT quarter_start, movie_id, sum(rating - mu) / (count(*) + 4.8) AS movie_effect
  FROM past GROUP BY ALL
),
user_effects AS (
  SELECT quarter_start, user_id, sum(rating - mu - movie_effect) / (count(*) + 4.8) AS user_effect
  FROM past JOIN movie_effects USING (quarter_start, movie_id) GROUP BY ALL
)
SELECT quarter_start, n_fit, count(*) AS n_eval,
       count(*) FILTER (movie_effect IS NULL OR user_effect IS NULL) AS n_cold,
       sqrt(avg((mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0) - rating) ** 2)) AS rmse
FROM (SELECT *, quarter AS quarter_start FROM dated)
JOIN fits USING (quarter_start)
LEFT JOIN movie_effects USING (quarter_start, movie_id)
LEFT JOIN user_effects USING (quarter_start, user_id)
GROUP BY quarter_start, n_fit
