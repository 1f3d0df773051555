WITH runs AS (SELECT 'plain' AS run, 0 AS penalty),
training AS ({{training_input}}), held_out AS ({{tuning_input}}),
{{fit_and_score}},
steps(step, model, eval_split, exact, reg_param) AS (
  SELECT 1, 'Just the average', 'test', rmse, NULL FROM ({{mean_model}})
  UNION ALL
  SELECT 2, 'Movie and User', 'test', sqrt(avg((two_effect_prediction - rating) ** 2)), NULL
  FROM scored WHERE is_warm
  UNION ALL
  SELECT 3, 'Regularized Movie and User', 'test', min(rmse), min(reg_param)
  FROM ({{sweep_two_effects}}) WHERE is_best
  UNION ALL
  SELECT 4, 'Regularized Movie, User, Genres, Rating Period and Date Effect Model', 'test',
         min(rmse), min(reg_param)
  FROM ({{sweep_five_effects}}) WHERE is_best
  UNION ALL
  SELECT 5, 'Validation set', 'validation', rmse, reg_param FROM ({{refit_and_validate}})
)
SELECT step, model, eval_split, round_even(exact, 4) AS rmse,
       round_even(100 * (previous - exact) / nullif(previous, 0), 4) AS improvement_pct, reg_param,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, step) = 1 AS is_best
FROM (SELECT *, lag(exact) OVER (PARTITION BY eval_split ORDER BY step) AS previous FROM steps)
