WITH runs AS ({{standard_run}}), training AS ({{training_input}}), held_out AS ({{holdout_input}}),
{{fit_and_score}}
SELECT * FROM scored
