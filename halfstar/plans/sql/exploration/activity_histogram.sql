WITH ids AS (
  SELECT 'user' AS axis, log10(count(*)) AS x FROM ({{valid_ratings}}) GROUP BY user_id
  UNION ALL SELECT 'movie', log10(count(*)) FROM ({{valid_ratings}}) GROUP BY movie_id
),
axes AS (
  SELECT axis, (max(x) - min(x)) / 29 AS w,
         if(w = 0, min(x), w / 2 + w * floor((min(x) + 1e-9 - w / 2) / w)) AS origin
  FROM ids GROUP BY axis
),
bins AS (
  SELECT axis, bin, origin + (bin - 1) * w AS low, origin + bin * w AS high
  FROM axes, range(1, 31) AS numbers(bin)
  WHERE w > 0 OR bin = 1
)
SELECT bins.axis, CAST(bin AS INTEGER) AS bin, 10 ** low AS lower_count, 10 ** high AS upper_count,
       count(x) FILTER (x <= high + 1e-9 AND (x > low + 1e-9 OR bin = 1)) AS n_ids
FROM bins JOIN ids USING (axis)
GROUP BY bins.axis, bin, low, high
