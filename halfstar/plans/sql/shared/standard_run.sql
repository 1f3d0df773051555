SELECT 'standard' AS run, CAST(4.8 AS DOUBLE) AS penalty
