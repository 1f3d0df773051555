WITH runs AS (SELECT 'plain' AS run, 0 AS penalty), training AS ({{training_input}}),
{{sequential_fit}}
SELECT factor, id, n, round(effect, 9) + 0.0 AS effect FROM ({{movie_and_user_rows}})
