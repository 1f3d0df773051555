WITH {{newcomer_audience}}, settings AS (SELECT 'ibcf' AS method, 700 AS size),
{{neighborhood_predictions}}
SELECT user_id, movie_id, prediction, n_neighbors FROM predictions
