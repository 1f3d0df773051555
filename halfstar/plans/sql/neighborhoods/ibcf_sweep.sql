WITH {{newcomer_audience}},
settings AS (SELECT 'ibcf' AS method, CAST(range AS INTEGER) AS size FROM range(350, 701, 25)),
{{neighborhood_predictions}}
SELECT size, n_hidden, n_scored, rmse, is_best FROM ({{hidden_cell_errors}})
