WITH points AS (
  SELECT 1 AS series, rating_period AS px, mean_rating AS y
  FROM ({{mean_by_period}}) WHERE rating_period IS NOT NULL
),
{{local_quadratic}}
SELECT position, x, trend FROM trends
