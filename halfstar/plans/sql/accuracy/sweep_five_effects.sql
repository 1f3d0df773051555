WITH runs AS ({{grid_runs}}), training AS ({{training_input}}), held_out AS ({{tuning_input}}),
{{fit_and_score}}
SELECT CAST(runs.run AS INTEGER) AS step, runs.penalty AS reg_param, count(rating) AS n_eval,
       n_eval - count(prediction) AS n_missing,
       CASE WHEN n_missing = 0 THEN sqrt(avg((prediction - rating) ** 2)) END AS rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9), step) = 1 AS is_best
FROM runs LEFT JOIN scored ON scored.run = runs.run AND is_warm
GROUP BY runs.run, runs.penalty
