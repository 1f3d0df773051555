WITH points AS (
  SELECT genres AS series, {{week_of_epoch}} - DATE '1970-01-01' AS px, avg(rating) AS y
  FROM ({{popular_genre_rows}}) WHERE px IS NOT NULL GROUP BY ALL
),
{{local_quadratic}}
SELECT series AS genres, position, x, trend FROM trends
