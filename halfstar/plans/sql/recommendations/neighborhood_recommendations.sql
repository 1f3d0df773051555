WITH {{newcomer_audience}}, settings AS ({{standard_settings}}),
{{neighborhood_predictions}}
SELECT method, user_id, movie_id,
       CAST(row_number() OVER (PARTITION BY method, user_id ORDER BY prediction DESC, movie_id)
            AS INTEGER) AS rank,
       prediction
FROM predictions
WHERE prediction > 3.5
QUALIFY rank <= 10
