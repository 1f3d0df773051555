SELECT CAST(step AS VARCHAR) AS run, 4 + (step - 1) / 5 AS penalty FROM range(1, 12) AS grid(step)
