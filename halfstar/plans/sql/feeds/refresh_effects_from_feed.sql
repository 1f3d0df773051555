WITH runs AS ({{standard_run}}),
training AS (
  SELECT r.*, {{feature_columns}}
  FROM ({{valid_ratings}} UNION ALL BY NAME {{counted_events}}) AS r
  LEFT JOIN movies AS m USING (movie_id)
),
{{sequential_fit}}
SELECT refreshed.factor, refreshed.id, refreshed.n, earlier.effect AS old_effect, refreshed.effect
FROM ({{movie_and_user_rows}}) AS refreshed
LEFT JOIN ({{reg_movie_user_effects}}) AS earlier
  ON earlier.factor = refreshed.factor AND earlier.id IS NOT DISTINCT FROM refreshed.id
