WITH points AS (
  SELECT 1 AS series, week - DATE '1970-01-01' AS px, mean_rating AS y
  FROM ({{mean_by_week}}) WHERE week IS NOT NULL
),
{{local_quadratic}}
SELECT position, x, trend FROM trends
