WITH runs(run, penalty) AS (VALUES ('raw', 0), ('reg', 4.8)),
training AS ({{training_input}}), held_out AS ({{tuning_input}}),
{{fit_and_score}},
supported AS (
  SELECT 'movie' AS axis, n, run, (two_effect_prediction - rating) ** 2 AS square
  FROM scored JOIN (SELECT movie_id, count(*) AS n FROM training GROUP BY ALL) USING (movie_id)
  WHERE is_warm
  UNION ALL
  SELECT 'user', n, run, (two_effect_prediction - rating) ** 2
  FROM scored JOIN (SELECT user_id, count(*) AS n FROM training GROUP BY ALL) USING (user_id)
  WHERE is_warm
)
SELECT axis, CAST(10 ** floor(log10(n)) AS BIGINT) AS support_from,
       count(*) FILTER (run = 'raw') AS n_eval,
       sqrt(avg(square) FILTER (run = 'raw')) AS rmse_raw,
       sqrt(avg(square) FILTER (run = 'reg')) AS rmse_reg
FROM supported
GROUP BY axis, support_from
