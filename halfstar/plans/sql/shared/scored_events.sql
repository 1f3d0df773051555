WITH runs AS ({{standard_run}}), training AS ({{training_input}}),
held_out AS (
  SELECT e.*, {{feature_columns}}
  FROM ({{counted_events}}) AS e LEFT JOIN movies AS m USING (movie_id)
),
{{fit_and_score}}
SELECT * REPLACE (mu + coalesce(list_sum(effects), 0) AS prediction),
       CAST(5 - list_count(effects) AS INTEGER) AS n_unseen
FROM (
  SELECT *, [movie_effect, user_effect, genres_effect, period_effect, week_effect] AS effects
  FROM scored
)
