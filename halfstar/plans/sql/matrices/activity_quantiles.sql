WITH cells AS ({{cells}}),
ids AS (
  SELECT 'user' AS axis, count(*) AS n FROM cells GROUP BY user_id
  UNION ALL SELECT 'movie', count(*) FROM cells GROUP BY movie_id
)
SELECT axis, count(n) AS n_ids, min(n) AS min_count, max(n) AS max_count, min(threshold) AS p90,
       count(*) FILTER (n > threshold) AS n_above
FROM (VALUES ('user'), ('movie')) AS axes(axis)
LEFT JOIN (
  SELECT *, round(quantile_cont(n, 0.9) OVER (PARTITION BY axis), 6) AS threshold FROM ids
) USING (axis)
GROUP BY axis
