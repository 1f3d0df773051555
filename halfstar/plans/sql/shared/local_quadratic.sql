-- Given points(series, px, y), fits each series at 80 positions: first a straight line to both y
-- and the square term, then what is left of the one to what is left of the other.
placed AS (
  SELECT *, low + (high - low) * (position - 1) / 79 AS x,
         79 * (px - low) - (high - low) * (position - 1) AS gap
  FROM (
    SELECT *, min(px) OVER s AS low, max(px) OVER s AS high, count(*) OVER s AS n
    FROM points WINDOW s AS (PARTITION BY series)
  ), range(1, 81) AS grid(position)
  WHERE n >= 2
),
scaled AS (
  SELECT *, gap / nullif(h, 0) AS u
  FROM placed JOIN (
    SELECT series, position, list_sort(list(abs(gap)))[3 * count(*) // 4] AS h
    FROM placed GROUP BY ALL
  ) USING (series, position)
),
centred AS (
  SELECT *, sum(w * u) OVER fit / sum(w) OVER fit AS centre, u - centre AS v
  FROM (SELECT *, CASE WHEN abs(u) < 1 THEN (1 - abs(u) ** 3) ** 3 END AS w FROM scaled)
  WINDOW fit AS (PARTITION BY series, position)
),
lines AS (
  SELECT *, sum(w * y) OVER fit / sum(w) OVER fit AS y_level,
         sum(w * v ** 2) OVER fit / sum(w) OVER fit AS square_level,
         sum(w * v * y) OVER fit / sum(w * v ** 2) OVER fit AS y_slope,
         sum(w * v ** 3) OVER fit / sum(w * v ** 2) OVER fit AS square_slope,
         y - y_level - y_slope * v AS y_left,
         v ** 2 - square_level - square_slope * v AS square_left
  FROM centred WINDOW fit AS (PARTITION BY series, position)
),
trends AS (
  SELECT series, CAST(position AS INTEGER) AS position, min(x) AS x,
         CASE WHEN count(w) >= 3
              THEN min(y_level - y_slope * centre)
                   + min(centre ** 2 - square_level + square_slope * centre)
                   * sum(w * square_left * y_left) / sum(w * square_left ** 2) END AS trend
  FROM lines GROUP BY series, position
)
