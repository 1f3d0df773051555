trained AS ({{centred_core}}), active AS ({{newcomer_cells}}), hidden AS ({{hidden_cells}})
