WITH {{newcomer_audience}}, settings AS ({{standard_settings}}),
{{neighborhood_predictions}}
SELECT method, n_hidden, n_scored, rmse, mse, mae FROM ({{hidden_cell_errors}})
