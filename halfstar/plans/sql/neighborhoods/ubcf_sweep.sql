WITH {{newcomer_audience}},
settings AS (SELECT 'ubcf' AS method, CAST(range AS INTEGER) AS size FROM range(50, 81, 5)),
{{neighborhood_predictions}}
SELECT size, n_hidden, n_scored, rmse, is_best FROM ({{hidden_cell_errors}})
