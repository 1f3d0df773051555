WITH tuned AS (SELECT min(reg_param) AS reg_param FROM ({{sweep_five_effects}}) WHERE is_best),
runs AS (SELECT 'final' AS run, coalesce(reg_param, 0) AS penalty FROM tuned),
training AS ({{training_input}} UNION ALL {{tuning_input}}),
held_out AS ({{holdout_input}}),
{{fit_and_score}},
fit AS (SELECT count(*) AS n_fit, avg(rating) AS mu FROM training)
SELECT reg_param, n_fit, fit.mu, count(rating) AS n_eval, n_eval - count(prediction) AS n_missing,
       CASE WHEN reg_param IS NOT NULL AND n_missing = 0
            THEN sqrt(avg((prediction - rating) ** 2)) END AS rmse
FROM tuned CROSS JOIN fit LEFT JOIN scored ON is_warm
GROUP BY reg_param, n_fit, fit.mu
