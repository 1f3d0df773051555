WITH {{newcomer_audience}}, settings AS (SELECT 'ubcf' AS method, 80 AS size),
{{neighborhood_predictions}}
SELECT user_id, movie_id, prediction, n_neighbors FROM predictions
