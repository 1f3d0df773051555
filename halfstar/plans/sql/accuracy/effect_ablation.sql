WITH runs AS (
  SELECT unnest(['none', 'movie', 'user', 'genres', 'period', 'week']) AS run, 4.8 AS penalty
),
training AS ({{training_input}}), held_out AS ({{tuning_input}}),
{{fit_and_score}}
SELECT runs.run AS left_out, count(rating) AS n_eval,
       CASE WHEN count(prediction) = n_eval THEN sqrt(avg((prediction - rating) ** 2)) END AS rmse
FROM runs LEFT JOIN scored ON scored.run = runs.run AND is_warm
GROUP BY runs.run
