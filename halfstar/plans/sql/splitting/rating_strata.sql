WITH counted AS ({{valid_ratings}}),
cuts AS (
  SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut FROM counted
),
bounds AS (
  SELECT cut AS lower_cut, coalesce(lead(cut) OVER (ORDER BY cut), cut) AS upper_cut,
         cut = min(cut) OVER () AS is_first
  FROM cuts
)
SELECT CAST(row_number() OVER (ORDER BY lower_cut) AS INTEGER) AS stratum, lower_cut, upper_cut,
       count(*) AS n, (n + 9) // 10 AS n_tenth, (3 * n + 3) // 4 AS n_three_quarters
FROM counted JOIN bounds ON rating <= upper_cut AND (rating > lower_cut OR is_first)
GROUP BY lower_cut, upper_cut
